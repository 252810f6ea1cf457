"""Built-in streaming jobs.

Each job processes all available files, stops, and returns its output table. Rerunning it with the
same `output`, after a crash or on a schedule, processes only new data. With `poll_seconds` it polls
continuously instead. Late rows are never dropped, so long-lived state is persisted in tables rather
than in watermarked state.
"""
