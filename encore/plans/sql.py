"""Shared pieces of the reference SQL kept beside the queries.

The reference SQL states what a query returns in plain SQL over the stored
tables (``cf_train``, ``cf_validation``, ``cf_test``, ``rec_lists``, ...).
Tests run it in DuckDB and compare it with the Spark result.
"""

# Valid rows of one split: no null field and at least one play.
VALID = "user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL AND count >= 1"


def clean(table: str) -> str:
    """Cleaned pairs of one stored split: distinct rows, counts summed per pair."""
    return (
        f"SELECT user_id, track_id, CAST(SUM(DISTINCT count) AS BIGINT) AS count "
        f"FROM {table} WHERE {VALID} GROUP BY user_id, track_id"
    )


# Cleaned pairs of all three splits with a split column.
CLEAN_ALL = (
    f"SELECT 'train' AS split, * FROM ({clean('cf_train')}) "
    f"UNION ALL SELECT 'validation' AS split, * FROM ({clean('cf_validation')}) "
    f"UNION ALL SELECT 'test' AS split, * FROM ({clean('cf_test')})"
)

# Cleaned held-out pairs with a split column.
CLEAN_HELD = (
    f"SELECT 'validation' AS split, * FROM ({clean('cf_validation')}) "
    f"UNION ALL SELECT 'test' AS split, * FROM ({clean('cf_test')})"
)

# Saved lists cleaned: first rank of each track, renumbered by rank then track.
CLEAN_LISTS = """
SELECT algorithm, split, user_id, track_id, score,
       CAST(ROW_NUMBER() OVER (PARTITION BY algorithm, split, user_id
                               ORDER BY rank, track_id) AS INTEGER) AS rank
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY algorithm, split, user_id, track_id
                               ORDER BY rank, score DESC) AS first_seen
  FROM rec_lists
) WHERE first_seen = 1
"""
