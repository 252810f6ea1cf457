"""Run `python -m formlearn --help` for the list of jobs."""

from formlearn.cli import main

main()
