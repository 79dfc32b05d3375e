"""Run all data reports as one resumable job that recomputes only failed or stale stages."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.plans.monitoring import features
from wickline.plans.monitoring.drift import drift_report
from wickline.plans.monitoring.inventory import dataset_inventory
from wickline.plans.monitoring.quality import quality_gate
from wickline.plans.monitoring.retention import retention_audit
from wickline.session import resolve_output_folder, run_concurrently
from wickline.sources.files import list_files
from wickline.sources.inputs import get_table_locations
from wickline.sources.tables import REPLACE, list_committed_writes, writing

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = (
    "stage string, output_rows bigint, failed_rows bigint, passed boolean, ran boolean"
)


class Stage(NamedTuple):
    """A report job with its input locations, parameters and optional pass/fail column (``verdict``)."""

    name: str
    run: Callable[[], DataFrame]
    inputs: Sequence[str]
    parameters: tuple = ()
    verdict: str | None = None


class Outcome(NamedTuple):
    """The result of a stage. Row counts are ``None`` if it raised an exception."""

    stage: str
    output_rows: int | None
    failed_rows: int | None
    passed: bool
    ran: bool


def _compute_fingerprint(spark: SparkSession, stage: Stage) -> str:
    """Hash the stage's parameters and the name, size and modification time of every input file."""
    input_files = list_files(spark, *stage.inputs)
    input_state = tuple(
        input_files.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*input_files.columns))
        ).first()
    )
    return hashlib.sha256(repr((input_state, stage.parameters)).encode()).hexdigest()[
        :24
    ]


def _count_stage_rows(
    spark: SparkSession, stage: Stage, folder: str
) -> tuple[int, int]:
    is_failed = ~F.col(stage.verdict) if stage.verdict else F.lit(False)
    return tuple(
        spark.read.parquet(folder).agg(F.count("*"), F.count_if(is_failed)).first()
    )


def run_stage(spark: SparkSession, stage: Stage, out_dir: str) -> Outcome:
    """Run a stage unless it already passed with the same inputs. Exceptions are logged and fail only this stage."""
    stage_dir = f"{out_dir}/stages/{stage.name}"
    try:
        fingerprint = _compute_fingerprint(spark, stage)
        last_commit = next(iter(list_committed_writes(spark, stage_dir)), None)
        if last_commit and last_commit.label == fingerprint:
            row_count, failed_count = _count_stage_rows(
                spark, stage, last_commit.folder
            )
            if not failed_count:
                return Outcome(
                    stage.name, row_count, failed_count, passed=True, ran=False
                )
        with writing(spark, stage_dir, REPLACE, fingerprint) as folder:
            stage.run().write.parquet(folder)
        row_count, failed_count = _count_stage_rows(spark, stage, folder)
        return Outcome(
            stage.name, row_count, failed_count, passed=not failed_count, ran=True
        )
    except Exception:
        log.exception("Stage %s could not finish.", stage.name)
        return Outcome(stage.name, None, None, passed=False, ran=True)


def run_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stages: Sequence[str] = (),
    rows_per_instrument: int = features.HISTORY_ROWS,
) -> DataFrame:
    """Run the named report stages (all by default) and return their row counts and ``passed`` and ``ran`` flags."""
    out_dir = resolve_output_folder(spark, out_dir)

    def build_stage(
        job: Callable[..., DataFrame],
        tables: list[str],
        *parameters,
        passed_column: str | None = None,
    ) -> Stage:
        inputs = [
            location
            for name in tables
            for location in get_table_locations(spark, data_dir, name)
        ]
        return Stage(
            job.__name__,
            partial(job, spark, data_dir, out_dir, *parameters),
            inputs,
            parameters,
            passed_column,
        )

    refresh_online_store = partial(features.materialize_history, spark, out_dir)
    chains = [
        [
            build_stage(
                dataset_inventory,
                ["raw_candles", "stored_candles", "stored_files", "ohlcv"],
            )
        ],
        [build_stage(quality_gate, ["stored_candles"], passed_column="success")],
        [
            build_stage(
                retention_audit, ["coins", "stored_files"], passed_column="present"
            )
        ],
        [build_stage(drift_report, ["stored_candles"])],
        [
            build_stage(
                features.feature_source, ["stored_candles"], rows_per_instrument
            ),
            Stage(
                "materialize_features",
                refresh_online_store,
                [features.get_history_folder(out_dir)],
            ),
        ],
    ]
    if unknown := set(stages) - {stage.name for chain in chains for stage in chain}:
        raise ValueError(f"Unknown stages: {', '.join(sorted(unknown))}.")

    def run_chain(chain: Sequence[Stage]) -> list[Outcome]:
        return [
            run_stage(spark, stage, out_dir)
            for stage in chain
            if not stages or stage.name in stages
        ]

    results = run_concurrently(spark, *[partial(run_chain, chain) for chain in chains])
    outcomes = pa.Table.from_pylist(
        [outcome._asdict() for chain in results for outcome in chain]
    )
    return spark.createDataFrame(outcomes, _OUTCOME_SCHEMA)


def run_report_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stages: Sequence[str] = (),
) -> DataFrame:
    """Run the report stages and retry failed stages once."""
    out_dir = resolve_output_folder(spark, out_dir)
    run_reports(spark, data_dir, out_dir, stages)
    return run_reports(spark, data_dir, out_dir, stages).withColumnRenamed(
        "ran", "ran_again"
    )
