"""SQL fragments shared by the reference queries (DuckDB dialect)."""

# A rating row ALS can train on: ids present and within 1..2^31-1, rating a number.
VALID = (
    "id IS NOT NULL AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL "
    "AND NOT isnan(rating) AND user_id BETWEEN 1 AND 2147483647 AND item_id BETWEEN 1 AND 2147483647"
)

# Valid ratings, each id once, typed for training.
VALID_RATINGS = (
    "SELECT DISTINCT id, user_id::INT AS user_id, item_id::INT AS item_id, rating, ts "
    f"FROM ratings WHERE {VALID}"
)

# Split bucket 0-99 of a row id: md5 of '42:<id>', first 8 hex digits, mod 100.
BUCKET = "(('0x' || substr(md5('42:' || id::VARCHAR), 1, 8))::BIGINT % 100)"

SPLIT = (
    f"CASE WHEN {BUCKET} < 60 THEN 'training' WHEN {BUCKET} < 90 THEN 'validation' ELSE 'test' END"
)

# Valid feed rows, each id once at its earliest delivery.
VALID_ARRIVALS = (
    "SELECT id, user_id::INT AS user_id, item_id::INT AS item_id, rating, ts, arrived_at FROM ("
    "SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at, user_id, item_id, rating, ts) AS rn "
    f"FROM rating_arrivals WHERE {VALID}) WHERE rn = 1"
)

# Valid ratings of history and feed, each id once; arrived_at is NULL for the history's.
MERGED = (
    f"SELECT id, user_id, item_id, rating, ts, NULL::TIMESTAMPTZ AS arrived_at FROM ({VALID_RATINGS}) "
    f"UNION ALL SELECT * FROM ({VALID_ARRIVALS}) WHERE id NOT IN (SELECT id FROM ({VALID_RATINGS}))"
)

# Every feed row once per id at its earliest delivery, no validity filter.
FIRST_ARRIVALS = (
    "SELECT id, user_id, item_id, rating, ts, arrived_at FROM ("
    "SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at, user_id, item_id, rating, ts) AS rn "
    "FROM rating_arrivals) WHERE rn = 1"
)

# Metadata rows with at least one user and one item vector of their rank under their id.
COMPLETE = (
    "SELECT m.id, m.rank, m.created FROM models m "
    "WHERE EXISTS (SELECT 1 FROM user_factors u WHERE u.model_id = m.id AND len(u.features) = m.rank) "
    "AND EXISTS (SELECT 1 FROM product_factors p WHERE p.model_id = m.id AND len(p.features) = m.rank)"
)

# CTEs: the default version (newest complete), its rank, and its clean factor rows.
RESOLVED_DEFAULT = f"""
v AS (SELECT max(id) AS v FROM ({COMPLETE})),
r AS (SELECT arg_max(rank, created) AS r FROM models WHERE id = (SELECT v FROM v)),
f AS (SELECT 'user' AS side, id, features FROM user_factors
        WHERE model_id = (SELECT v FROM v) AND len(features) = (SELECT r FROM r)
      UNION
      SELECT 'item' AS side, id, features FROM product_factors
        WHERE model_id = (SELECT v FROM v) AND len(features) = (SELECT r FROM r)),
clean AS (SELECT side, id, any_value(features) AS features FROM f GROUP BY side, id HAVING count(*) = 1),
cu AS (SELECT id, features FROM clean WHERE side = 'user'),
ci AS (SELECT id, features FROM clean WHERE side = 'item')
"""

# CTEs: the clean factor rows of all versions in cv (id, rank).
CLEAN_ALL = """
fa AS (SELECT 'user' AS side, u.model_id, u.id, u.features FROM user_factors u
         JOIN cv ON u.model_id = cv.id AND len(u.features) = cv.rank
       UNION
       SELECT 'item' AS side, p.model_id, p.id, p.features FROM product_factors p
         JOIN cv ON p.model_id = cv.id AND len(p.features) = cv.rank),
clean_all AS (SELECT model_id, side, id, any_value(features) AS features FROM fa
              GROUP BY model_id, side, id HAVING count(*) = 1)
"""
