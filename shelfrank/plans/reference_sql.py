"""DuckDB statements of what the jobs compute, keyed by job name.

Each statement runs over the shop tables registered as views under their own names and
returns the same rows as the Spark job of that name. Tests use them as an independent check.
"""

from shelfrank.plans import ingest, two_tower_prep

QUERIES = {
    "review_ingest": ingest.REVIEW_LINES_PARSED_SQL,
    "metadata_ingest": ingest.METADATA_LINES_SQL,
    "metadata_parse": ingest.METADATA_PARSED_SQL,
    "interactions_kcore": two_tower_prep.KCORE_SQL,
    "kcore_round_counts": two_tower_prep.KCORE_ROUNDS_SQL,
    "leave_one_out_split": two_tower_prep.LEAVE_ONE_OUT_SQL,
    "split_audit": two_tower_prep.SPLIT_AUDIT_SQL,
    "candidate_items": two_tower_prep.CANDIDATE_ITEMS_SQL,
    "popular_items": two_tower_prep.POPULAR_ITEMS_SQL,
    "popularity_baseline_eval": two_tower_prep.POPULARITY_BASELINE_SQL,
    "user_history_table": two_tower_prep.USER_HISTORY_SQL,
    "one_test_row_per_user": two_tower_prep.ONE_TEST_ROW_SQL,
}
