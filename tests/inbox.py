"""Helpers that create input files for the ingestion tests."""

import json
from dataclasses import replace
from pathlib import Path

from gradeflow.plans.load import Inputs
from gradeflow.schemas import ASSESSMENTS, WEIGHTS
from gradeflow.sources.store import Store
from gradeflow.streaming.ingest import ingest_stream


class Inbox:
    """A feed directory and two CSV files for one student enrolled in section 1 of course C."""

    def __init__(self, folder: Path) -> None:
        self.feed = folder / "feed"
        self.weights = folder / "weights.csv"
        self.overrides = folder / "corrections.csv"
        self.inputs = Inputs(str(self.feed), str(self.weights), str(self.overrides))

    def deliver(self, *items: dict) -> None:
        """Add a feed document with the given items, ordered after all existing documents."""
        self.deliver_text(make_document(*items))

    def deliver_text(self, body: str) -> None:
        """Add a feed document with the given raw body."""
        self.feed.mkdir(exist_ok=True)
        (self.feed / f"{len(list(self.feed.iterdir())) + 1}.json").write_text(body)

    def weigh(self, course_code: str, *weights: object) -> None:
        """Write a weights CSV with a single row."""
        self.weights.write_text(
            f"{','.join(WEIGHTS.names)}\n{course_code},{','.join(map(str, weights))}"
        )

    def correct(self, *grades: tuple[str, object]) -> None:
        """Write a corrections CSV with one row per ``(label, grade)`` pair."""
        lines = [f"1,,,{label},,,{grade}," for label, grade in grades]
        self.overrides.write_text("\n".join([",".join(ASSESSMENTS.names[1:]), *lines]))


def make_document(*items: dict) -> str:
    """Build a JSON feed document whose items default to section 1 of course C."""
    return json.dumps(
        {"data": [{"IDTURMADISC": 1, "CODDISC": "C"} | item for item in items]}
    )


def make_graded_item(label: str | None, grade: object) -> dict:
    """Build a feed item with a label and a grade."""
    return {"PROVA": label, "NOTA": grade}


def make_delivery(
    arrival_no: int | None, payload_id: int, *items: dict, student: int = 1
) -> str:
    """Build the JSON line for a relay delivery, with its body from `make_document`."""
    envelope = {"arrival_no": arrival_no, "payload_id": payload_id, "id_aluno": student}
    return json.dumps(envelope | {"body": make_document(*items)})


def stream_deliveries(
    store: Store, inbox: Inbox, folder: Path, max_files: int | None = None
) -> None:
    """Ingest all available deliveries, storing the stream's checkpoint under ``folder``."""
    inputs = replace(inbox.inputs, feed_format="deliveries")
    ingest_stream(
        store, inputs, str(folder / "at"), max_files=max_files
    ).awaitTermination()
