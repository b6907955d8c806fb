"""Key constraint checks do only the work needed to resolve conflicts."""

from pyspark.sql.functions import spark_partition_id

from tests.helpers.results import collect_sorted_rows
from tests.helpers.tables import MESSAGE_LOG_TABLE, make_dataframe, make_message, uid
from tillworks.plans.compaction import compact
from tillworks.sources import keys
from tillworks.streaming import codec, constraints, ledger
from tillworks.streaming.consumer import Consumer
from tillworks.streaming.topics import CARTS, SESSIONS

TOPICS = [SESSIONS, CARTS]


def load(store, messages):
    return Consumer(store, TOPICS, constrained=TOPICS).load(
        make_dataframe(store.spark, MESSAGE_LOG_TABLE, messages)
    )


def test_only_unresolved_keys_are_checked_iteratively(store, monkeypatch):
    original_violations = constraints.violations
    checked_arrivals = []

    def spy_violations(references_df, scratch):
        checked_arrivals.extend(collect_sorted_rows(references_df, "arrival_no"))
        return original_violations(references_df, scratch)

    monkeypatch.setattr(constraints, "violations", spy_violations)
    sessions = [
        make_message(SESSIONS, n, n, timestamp_start=f"2024-03-01T00:00:{n}")
        for n in range(10, 30)
    ]
    carts = [
        make_message(CARTS, 40, 1, session_id=uid(17)),
        make_message(CARTS, 41, 2, session_id=uid(99)),
    ]
    assert collect_sorted_rows(
        ledger.quarantine(load(store, sessions + carts), TOPICS), "arrival_no"
    ) == [(41,)]
    assert checked_arrivals == [(17,), (40,), (41,)]


def test_key_lookup_across_bucketed_tables_uses_single_join_without_sort(
    spark, store, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    cart = make_message(CARTS, 2, 2, session_id=uid(1))
    load(store, [make_message(SESSIONS, 1, 1), cart])
    references_df = constraints.extract_key_references(
        codec.decode(make_dataframe(spark, MESSAGE_LOG_TABLE, [cart]), CARTS),
        CARTS,
        True,
    )
    expected = [
        (f"carts:{uid(2)}", 2),
        (f"shop_sessions:{uid(1)}", 1),
        (f"shop_users:{uid(0)}", None),
    ]

    compact(store, TOPICS)
    existing_keys_df = constraints.find_existing_keys(
        references_df, store.current(), TOPICS, TOPICS
    )
    plan = existing_keys_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join ") == 1 and "Sort" not in plan
    assert collect_sorted_rows(existing_keys_df) == expected

    configure("spark.sql.shuffle.partitions", 3)
    compact(store, [CARTS])
    assert (
        collect_sorted_rows(
            constraints.find_existing_keys(
                references_df, store.current(), TOPICS, TOPICS
            )
        )
        == expected
    )


def test_stored_keys_do_not_cause_partition_skew(spark, as_if_large):
    keys_df = spark.range(1000).selectExpr(
        "string(id) AS key", "if(id < 10, id, NULL) AS held"
    )
    remaining_df = keys.exclude_keys_claimed_by(
        keys_df, spark.range(5).toDF("arrival_no")
    )
    partition_sizes = [
        size for _, size in remaining_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 995 and max(partition_sizes) < 300
