"""Shared SQL fragments (DuckDB dialect) that state what the cleaning steps produce.

They back the reference SQL constants that live next to each job; tests run those constants
in DuckDB over the same Parquet tables and compare with the Spark result.
"""

# White space of any kind, as stripped by label normalisation.
WS_CLASS = r"[\t\n\x{0B}\f\r \p{Z}\x{85}\x{1C}-\x{1F}]"


def normalized(expr: str) -> str:
    return f"regexp_replace(replace({expr}, '.', ''), '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def category_sql(expr: str) -> str:
    stripped = f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"
    return f"nullif(nullif(lower({stripped}), ''), '?')"


FEATURE_LIST = (
    "age, workclass, fnlwgt, education, education_num, marital_status, occupation, relationship, "
    "race, sex, capital_gain, capital_loss, hours_per_week, native_country"
)

SENTINEL_FREE_RECORDS = """
  SELECT record_id, enumerator_id, batch_id, collected_at, ingested_at, age,
         CASE WHEN workclass = '?' THEN NULL ELSE workclass END AS workclass, fnlwgt,
         CASE WHEN education = '?' THEN NULL ELSE education END AS education, education_num,
         CASE WHEN marital_status = '?' THEN NULL ELSE marital_status END AS marital_status,
         CASE WHEN occupation = '?' THEN NULL ELSE occupation END AS occupation,
         CASE WHEN relationship = '?' THEN NULL ELSE relationship END AS relationship,
         CASE WHEN race = '?' THEN NULL ELSE race END AS race,
         CASE WHEN sex = '?' THEN NULL ELSE sex END AS sex,
         capital_gain, capital_loss, hours_per_week,
         CASE WHEN native_country = '?' THEN NULL ELSE native_country END AS native_country
  FROM census_records"""

# CTEs ending in `clean`: steps 1 to 5 of cleaning (distinct, sentinels, keep-first dedupe,
# attach normalised labels, keep usable labels).
CLEAN_CTES = f"""
  sent AS ({SENTINEL_FREE_RECORDS}),
  dedup AS (
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY {FEATURE_LIST} ORDER BY record_id) AS rn FROM sent)
    WHERE rn = 1),
  lab AS (SELECT DISTINCT record_id, {normalized('income')} AS income FROM census_labels),
  clean AS (
    SELECT d.record_id, {', '.join('d.' + c.strip() for c in FEATURE_LIST.split(','))}, l.income
    FROM dedup d JOIN lab l ON d.record_id = l.record_id
    WHERE l.income IN ('<=50K', '>50K'))"""

# CTEs ending in `splitted`: the clean rows with their split, seed 42 and test share 0.2.
SPLIT_CTES = f"""{CLEAN_CTES},
  cnt AS (SELECT income, count(*) AS n_c FROM clean GROUP BY income),
  tot AS (SELECT sum(n_c) AS n, CAST(ceil(sum(n_c) * 0.2) AS BIGINT) AS n_test FROM cnt),
  q AS (SELECT income, (n_c * (n - n_test)) // n AS base, (n_c * (n - n_test)) % n AS rem,
               n - n_test AS n_train FROM cnt, tot),
  quota AS (SELECT income, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, income)
                       <= n_train - sum(base) OVER () THEN 1 ELSE 0 END AS quota FROM q),
  ranked AS (SELECT c.*, row_number() OVER (PARTITION BY income
               ORDER BY md5('42:' || CAST(record_id AS VARCHAR)), record_id) AS rk FROM clean c),
  splitted AS (
    SELECT r.* EXCLUDE (rk), CASE WHEN rk <= quota THEN 'train' ELSE 'test' END AS split
    FROM ranked r JOIN quota USING (income))"""
