"""Test that reloading a source shuffles only its keys. All flight data is synthetic."""

from skyledger.plans import additions
from skyledger.plans.facts import choose_new_facts
from skyledger.storage.scratch import Scratch
from tests import histories
from tests.support import collect_sorted_rows, settings


def test_stored_flights_are_filtered_out_before_deduplicating_full_rows(
    spark, tmp_path, monkeypatch
):
    warehouse = histories.build_warehouse_with_history(spark, tmp_path, 3000)
    original_keep_first = additions.keep_first
    dedup_input_counts = []

    def spy_keep_first(rows, *args, **aggregates):
        dedup_input_counts.append(rows.count())
        return original_keep_first(rows, *args, **aggregates)

    def collect_new_facts(first_key, last_key, *extra_flight_numbers):
        flights = histories.facts(spark, first_key, last_key).selectExpr(
            "flight_number", "flight_key AS load_order"
        )
        for load_order, flight_number in enumerate(
            extra_flight_numbers, start=last_key + 1
        ):
            flights = flights.union(spark.sql(f"SELECT {flight_number}, {load_order}"))
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), Scratch(
            spark
        ) as scratch:
            new_facts_df, fact_additions = choose_new_facts(
                warehouse, {"feed": flights}, scratch
            )
            return (
                collect_sorted_rows(new_facts_df, "flight_key", "flight_number"),
                fact_additions.copies["feed"],
            )

    monkeypatch.setattr(additions, "keep_first", spy_keep_first)
    assert collect_new_facts(1, 3000) == ([], 0) and dedup_input_counts[-1] == 0
    assert collect_new_facts(1, 3000, "'new'", "NULL", "'new'", "NULL") == (
        [(3001, "new"), (3002, None)],
        4,
    )
    assert dedup_input_counts[-1] < 30
    new_rows, candidate_count = collect_new_facts(2991, 3100)
    assert [key for key, _ in new_rows] == list(
        range(3001, 3101)
    ) and candidate_count == 100
