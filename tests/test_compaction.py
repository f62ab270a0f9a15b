"""Tests for fact table file compaction."""

from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.maintenance import queries
from skyledger.maintenance.compaction import (
    CompactionError,
    MonthCompactionResult,
    compact_facts,
)
from skyledger.warehouse import layout
from skyledger.warehouse.schema import FACT_FLIGHT
from tests import histories
from tests.support import (
    assert_same_rows,
    expected_rows,
    collect_sorted_rows,
    collect_scan_metrics,
)


def _files(warehouse, months=None):
    return set(warehouse.read(FACT_FLIGHT, months).inputFiles())


def test_compaction_clusters_files_preserves_rows_and_skips_unchanged_months(
    spark, tmp_path
):
    warehouse = histories.build_warehouse_with_history(spark, tmp_path, 12_000)
    histories.extend(warehouse, 12_001, 24_000)
    original_rows = collect_sorted_rows(warehouse.read(FACT_FLIGHT))
    assert compact_facts(warehouse, 3000) == [
        MonthCompactionResult(month, 4, 3, True) for month in histories.MONTHS
    ]
    assert collect_sorted_rows(warehouse.read(FACT_FLIGHT)) == original_rows
    for file in _files(warehouse):
        facts = pq.read_table(file).to_pylist()
        cluster_key_runs = [
            key
            for key, _ in groupby(
                (fact["airline_key"], fact["route_key"]) for fact in facts
            )
        ]
        assert len(facts) in (2666, 2667) and len(cluster_key_runs) == len(
            set(cluster_key_runs)
        )
    for predicate in ("airline_key = 9", "route_key = 20001"):
        assert (
            collect_scan_metrics(
                warehouse.read(FACT_FLIGHT).where(predicate), FACT_FLIGHT.name
            )["rows"]
            < 0.4 * 24_000
        )

    compacted_files = _files(warehouse)
    assert not any(result.rewritten for result in compact_facts(warehouse, 3000))
    assert _files(warehouse) == compacted_files
    constant_keys = {
        "date_key": F.lit(20240201),
        "airline_key": F.lit(1),
        "route_key": F.lit(1),
    }
    warehouse.append(
        FACT_FLIGHT, histories.facts(spark, 24_001, 28_000).withColumns(constant_keys)
    )
    rewritten_months = [
        result for result in compact_facts(warehouse, 3000) if result.rewritten
    ]
    assert rewritten_months == [MonthCompactionResult(202402, 5, 4, True)]
    assert _files(warehouse) & compacted_files == _files(warehouse, [202401, 202403])
    assert [pq.read_table(file).num_rows for file in _files(warehouse, [202402])] == [
        3000
    ] * 4


def test_compaction_keeps_original_files_when_validation_fails(
    spark, tmp_path, monkeypatch
):
    warehouse = histories.build_warehouse_with_history(spark, tmp_path, 60)
    original_writer = layout.writer
    original_files = _files(warehouse)

    def corrupting_writer(table, df, row_group_size):
        return original_writer(
            table, df.replace(7, None, "delay_minutes"), row_group_size
        )

    with monkeypatch.context() as patch, pytest.raises(CompactionError):
        patch.setattr(layout, "writer", corrupting_writer)
        compact_facts(warehouse)
    assert _files(warehouse) == original_files
    compact_facts(warehouse)
    assert (len(_files(warehouse)), warehouse.count(FACT_FLIGHT)) == (3, 60)


def test_compaction_job_returns_every_fact_with_key_and_file_position(spark, messy_dir):
    facts = queries.fact_compaction(spark, messy_dir).collect()
    expected = expected_rows("facts_of_deliveries", messy_dir)
    assert_same_rows([(*fact[:2], *fact[4:]) for fact in facts], expected)
    for _, month_rows in groupby(
        sorted((f.date_key // 100, f.file_no, f.row_no) for f in facts), lambda f: f[0]
    ):
        positions = [row[1:] for row in month_rows]
        assert positions == [(1, index + 1) for index in range(len(positions))]
