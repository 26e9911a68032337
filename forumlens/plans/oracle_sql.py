"""Shared pieces of the DuckDB reference SQL that the tests compare queries with.

The SQL runs over the same Parquet tables registered as views under their table names.
"""

# The periods as (period, feed_id) rows; 'all' has no rows since it means no restriction.
SCOPES_CTE = """
bounds AS (SELECT max(created) AS as_of FROM feeds),
latest AS (SELECT feed_id FROM feeds ORDER BY created DESC, feed_id DESC LIMIT 1),
spans AS (SELECT * FROM (VALUES ('day', 1), ('week', 7)) t(period, days)),
scopes AS (
    SELECT 'hour' AS period, feed_id FROM latest
    UNION ALL
    SELECT s.period, f.feed_id FROM feeds f, bounds b, spans s
    WHERE f.created >= b.as_of - s.days * INTERVAL 1 DAY
    UNION ALL
    SELECT s.period, l.feed_id FROM latest l, spans s, bounds b
    WHERE NOT EXISTS (SELECT 1 FROM feeds f WHERE f.created >= b.as_of - s.days * INTERVAL 1 DAY)
),
periods AS (SELECT * FROM (VALUES ('hour'), ('day'), ('week'), ('all')) t(period))
"""


def rounded_mean_sql(total: str, count: str) -> str:
    """Exact half-to-even rounded mean in integer arithmetic."""
    rem = f"((({total}) % ({count}) + ({count})) % ({count}))"
    quot = f"((({total}) - {rem}) // ({count}))"
    return (f"CASE WHEN ({count}) > 0 THEN CAST({quot} + CASE WHEN 2 * {rem} > ({count}) "
            f"OR (2 * {rem} = ({count}) AND {quot} % 2 <> 0) THEN 1 ELSE 0 END AS BIGINT) END")
