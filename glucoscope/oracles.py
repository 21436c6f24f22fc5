"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the Spark plans.

Each ``sql/<job>.sql`` file is written independently of the Spark plan (joins and windows rather
than the operators' aggregates), so agreement is evidence both are right.  It reads the
raw tables under their own names, and steps that several jobs share from ``sql/steps``.
"""

from __future__ import annotations

import re
from importlib import resources


# Streaming jobs end in exactly the table their batch job returns.
SAME_RESULT_AS = {
    "cgm_stream_ingest": "cgm_ingest",
    "pump_stream_ingest": "pump_ingest",
    "mode_switch_stream": "mode_switch_times",
    "daily_band_stream": "daily_band_pct",
    "time_in_range_stream": "time_in_range_report",
    "meal_anchor_stream": "meal_anchors",
}


def _texts(folder) -> dict[str, str]:
    return {p.name.removesuffix(".sql"): p.read_text() for p in sorted(folder.iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}


def _with_steps(text: str, steps: dict[str, str]) -> str:
    """The query with the shared steps that it names, and those that these name, ahead of it."""
    needed: dict[str, str] = {}

    def add(sql: str) -> None:
        for word in re.findall(r"\w+", re.sub(r"--.*", "", sql)):
            if word in steps and steps[word] != sql and word not in needed:
                add(steps[word])
                needed[word] = f"{word} AS (\n{steps[word]})"

    add(text)
    return f"WITH {', '.join(needed.values())}\nSELECT * FROM (\n{text})" if needed else text


def all_oracles() -> dict[str, str]:
    """Job name to SQL text for every job that has reference SQL."""
    folder = resources.files("glucoscope") / "sql"
    steps = _texts(folder / "steps")
    out = {job: _with_steps(text, steps) for job, text in _texts(folder).items()}
    for job, same in SAME_RESULT_AS.items():
        out[job] = out[same]
    return out
