"""Audit trail of a run: numbered stage events appended to the log table.

Every event is stored when it happens, so the log of a run that was killed still names the stage it
was in. Rows of earlier runs are never touched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from ledgerlake.warehouse.store import Warehouse


class AuditLog:
    def __init__(self, warehouse: Warehouse, run_id: str | None = None):
        self.warehouse = warehouse
        self.run_id = run_id or uuid.uuid4().hex
        self.seq = 0
        self.latest = dt.datetime.min

    def event(self, text: str) -> None:
        self.seq += 1
        self.latest = max(self.latest, dt.datetime.now())       # clocks may be set back
        row = (self.run_id, self.seq, text, self.latest)
        self.warehouse.append("audit_log", self.warehouse.spark.createDataFrame([row], self.warehouse.schema("audit_log")))

    def start(self, stage: str) -> None:
        self.event(f"{stage}: started")

    def end(self, stage: str, rows: int, note: str = "") -> None:
        self.event(f"{stage}: finished, {rows} rows written" + (f"; {note}" if note else ""))

    def error(self, stage: str, exc: BaseException) -> None:
        self.event(f"{stage}: failed: {type(exc).__name__}: {exc}")

    def last_stage(self) -> tuple[str, bool] | None:
        """The stage of this run that started last, and whether the log shows its end or failure."""
        rows = (self.warehouse.read("audit_log").where(F.col("run_id") == self.run_id)
                .select("seq", F.split("log_data", ": ").alias("parts")))
        started = rows.where("parts[1] = 'started'").orderBy(F.desc("seq")).first()
        if started is None:
            return None
        stage = started.parts[0]
        later = rows.where((F.col("seq") > started.seq) & (F.col("parts")[0] == stage))
        return stage, not later.isEmpty()

    def stage(self, name: str):
        """Context manager logging a stage's start, its end (with rows) or its error.

        A process that is told to stop (``KeyboardInterrupt``, ``SystemExit``) logs nothing more.
        """
        return _Stage(self, name)


class _Stage:
    def __init__(self, log: AuditLog, name: str):
        self.log = log
        self.name = name
        self.rows = 0
        self.note = ""

    def __enter__(self):
        self.log.start(self.name)
        return self

    def __exit__(self, kind, exc, tb):
        if exc is None:
            self.log.end(self.name, self.rows, self.note)
        elif isinstance(exc, Exception):
            self.log.error(self.name, exc)
        return False
