"""Test the CLI and the README examples."""

import re
from pathlib import Path

import pytest

from formlearn.cli import discover_commands, main
from formlearn.sources.tables import read_table
from tests import brute_force as plain
from tests.helpers import collect_rows

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_every_readme_job_is_a_command_with_help(capsys):
    job_table = README.partition("## The jobs")[2].partition("The input tables")[0]
    documented_jobs = set(re.findall(r"`(\w+_\w+)`", job_table))
    assert {name.replace("_", "-") for name in documented_jobs} <= set(
        discover_commands()
    )
    for arguments in (["--help"], *([name, "--help"] for name in discover_commands())):
        with pytest.raises(SystemExit, match="0"):
            main(arguments)
    assert "--poll-seconds" in capsys.readouterr().out


def test_fit_and_score_as_separate_commands(spark, awkward_dir, tmp_path, output):
    files = {
        file["file_name"]: file for file in plain.table(awkward_dir, "response_files")
    }
    training_path = tmp_path / "Z_0.csv"
    scoring_path = tmp_path / "Z_2.csv"
    for path in (training_path, scoring_path):
        path.write_bytes(files[path.name]["content"].encode())

    main(["fit-knn", "--folder", str(training_path), "--output", output, "--k", "5"])
    training_path.unlink()
    result_path = str(tmp_path / "result")
    main(
        [
            "score-files",
            f"--folder={scoring_path}",
            f"--model={output}/model",
            f"--result={result_path}",
        ]
    )
    header, records = plain.split_csv(files[scoring_path.name]["content"])
    assert len(collect_rows(result_path)) == sum(
        len(fields) <= len(header) for fields in records
    )


def test_readme_examples_run(spark, tables_root, tmp_path):
    data_dir = str(tables_root / "sf0.001")
    for file in plain.table(data_dir, "response_files"):
        folder = (
            tmp_path / "exports" / ("training" if file["kind"] == "training" else "new")
        )
        folder.mkdir(parents=True, exist_ok=True)
        (folder / file["file_name"]).write_bytes((file["content"] or "").encode())
    namespace = {name: str(tmp_path / name) for name in ("exports", "models", "runs")}
    namespace |= {"spark": spark, "responses": read_table(spark, data_dir, "responses")}
    exec("\n".join(re.findall(r"```python\n(.*?)```", README, re.DOTALL)), namespace)
    assert {path.name for path in (tmp_path / "models").iterdir()} == {"knn", "network"}
    predictions = collect_rows(str(tmp_path / "runs" / "scored" / "predictions"))
    assert len(predictions) == len(list(plain.read_valid_records(data_dir, "scoring")))
