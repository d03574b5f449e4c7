"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a complete query over views named after the tables
(``passengers``, ``manifest_lines``, ``scoring_requests``, ``outcomes``).
The tests run them with DuckDB and compare the results with the Spark jobs.
They are written independently of the Spark code: window functions where the
jobs use aggregations, joins where the jobs use literal maps.
"""

# Seeded keyed split: first 8 hex digits of md5('12345:<id>') mod 10000 below 7000 is train.
_SPLIT = (
    "CASE WHEN ('0x' || substr(md5('12345:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT % 10000 < 7000 "
    "THEN 'train' ELSE 'test' END"
)
SPLIT_OF_PASSENGER = _SPLIT.format(key="PassengerId")

# Age bands: edges 0.83, 21, 26, 33, 71; fare bands: edges 7.225, 8.122, 26, 83.475.
_AGE_BAND = (
    "CASE WHEN {a} IS NULL OR isnan({a}) THEN NULL ELSE (({a} >= 0.83)::INT + ({a} >= 21)::INT + "
    "({a} >= 26)::INT + ({a} >= 33)::INT + ({a} >= 71)::INT)::DOUBLE END"
)
_FARE_BAND = (
    "CASE WHEN {f} IS NULL OR isnan({f}) THEN NULL ELSE (({f} >= 7.225)::INT + ({f} >= 8.122)::INT + "
    "({f} >= 26)::INT + ({f} >= 83.475)::INT)::DOUBLE END"
)

_VALID = (
    "Survived IN (0, 1) AND Sex IS NOT NULL AND Fare IS NOT NULL AND NOT isnan(Fare) "
    "AND NOT coalesce(isnan(Age), false)"
)


def _vocabulary(column: str) -> str:
    return f"""
SELECT {column}, count(*) AS rows,
       (row_number() OVER (ORDER BY count(*) DESC, {column}) - 1)::DOUBLE AS idx
FROM passengers WHERE {column} IS NOT NULL GROUP BY {column}
"""


SEX_VOCABULARY = _vocabulary("Sex")
EMBARKED_VOCABULARY = _vocabulary("Embarked")
TICKET_VOCABULARY = _vocabulary("Ticket")

SEX_INDEX = f"""
WITH vocab AS ({_vocabulary("Sex")})
SELECT p.PassengerId, p.loaded_at, p.Sex, v.idx AS Sex_indexed
FROM passengers p LEFT JOIN vocab v ON p.Sex = v.Sex
"""

SPLIT_TRAIN_TEST = f"SELECT PassengerId, loaded_at, {SPLIT_OF_PASSENGER} AS split FROM passengers"

SPLIT_COUNTS = f"""
SELECT split, count(*) AS rows FROM (SELECT {SPLIT_OF_PASSENGER} AS split FROM passengers)
GROUP BY ROLLUP (split)
"""

LABEL_BALANCE_BY_SPLIT = f"""
SELECT {SPLIT_OF_PASSENGER} AS split, Survived, count(*) AS rows FROM passengers GROUP BY ALL
"""

_SPLIT_MEANS = f"""
split_rows AS (SELECT *, {SPLIT_OF_PASSENGER} AS split FROM passengers),
means AS (
  SELECT split,
         avg(CASE WHEN Age IS NOT NULL AND NOT isnan(Age) AND Age <> 26 THEN Age END) AS mean_age,
         count(CASE WHEN Age IS NOT NULL AND NOT isnan(Age) AND Age <> 26 THEN 1 END) AS used,
         count(CASE WHEN Age IS NULL OR Age = 26 THEN 1 END) AS replaced
  FROM split_rows GROUP BY split),
imputed AS (
  SELECT r.*, CASE WHEN r.Age IS NULL OR r.Age = 26 THEN m.mean_age ELSE r.Age END AS Age_replace_missings
  FROM split_rows r JOIN means m USING (split))
"""

AGE_IMPUTE_MEANS = f"WITH {_SPLIT_MEANS} SELECT split, mean_age, used, replaced FROM means"

AGE_IMPUTED = f"WITH {_SPLIT_MEANS} SELECT PassengerId, loaded_at, split, Age, Age_replace_missings FROM imputed"

AGE_BUCKETS = f"""
WITH {_SPLIT_MEANS}
SELECT PassengerId, loaded_at, Age_replace_missings,
       {_AGE_BAND.format(a="Age_replace_missings")} AS Age_replace_missings_discretized
FROM imputed
"""

FARE_BUCKETS = f"""
SELECT PassengerId, loaded_at, Fare, {_FARE_BAND.format(f="Fare")} AS Fare_discretized FROM passengers
"""

# Landed lines: strip one trailing CR and one leading BOM, split on tabs, parse.
_NUMERIC = {
    "PassengerId": "BIGINT",
    "Survived": "INTEGER",
    "Pclass": "INTEGER",
    "Age": "DOUBLE",
    "SibSp": "INTEGER",
    "Parch": "INTEGER",
    "Fare": "DOUBLE",
}
_COLUMNS = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked"]


def _field(i: int) -> str:
    return f"f[{i + 1}]"


def _parse(i: int, name: str) -> str:
    tok = _field(i)
    if name in _NUMERIC:
        return f"CASE WHEN {tok} IN ('', 'NA', 'nan', 'null') THEN NULL ELSE TRY_CAST({tok} AS {_NUMERIC[name]}) END"
    return f"NULLIF({tok}, '')"


def _bad(i: int, name: str) -> str:
    tok = _field(i)
    return f"({tok} NOT IN ('', 'NA', 'nan', 'null') AND TRY_CAST({tok} AS {_NUMERIC[name]}) IS NULL)"


_CLASSIFIED = f"""
cleaned AS (
  SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS no_cr
  FROM manifest_lines),
texts AS (
  SELECT *, CASE WHEN starts_with(no_cr, chr(65279)) THEN substr(no_cr, 2) ELSE no_cr END AS text FROM cleaned),
fielded AS (SELECT *, string_split(text, chr(9)) AS f FROM texts),
classified AS (
  SELECT *,
    CASE WHEN no_cr = '' THEN 'blank'
         WHEN text = array_to_string(['{"', '".join(_COLUMNS)}'], chr(9)) THEN 'header'
         WHEN len(f) <> 12 THEN 'bad'
         WHEN {' OR '.join(_bad(i, c) for i, c in enumerate(_COLUMNS) if c in _NUMERIC)} THEN 'bad'
         ELSE 'data' END AS kind,
    CASE WHEN len(f) <> 12 THEN 'field_count' ELSE 'bad_number' END AS why
  FROM fielded)
"""

_PARSED_COLUMNS = ",\n       ".join(f"{_parse(i, c)} AS {c}" for i, c in enumerate(_COLUMNS))

PARSE_MANIFEST_LINES = f"""
WITH {_CLASSIFIED}
SELECT {_PARSED_COLUMNS}, source_file, line_no
FROM classified WHERE kind = 'data'
"""

STREAM_VALIDATE_LINES = f"""
WITH {_CLASSIFIED}
SELECT {_PARSED_COLUMNS}, source_file, loaded_at, line_no
FROM classified WHERE kind = 'data'
"""

QUARANTINE_BAD_LINES = f"""
WITH {_CLASSIFIED}
SELECT source_file, line_no, why AS reason, line FROM classified WHERE kind = 'bad'
"""

LANDED_FILE_SUMMARY = f"""
WITH {_CLASSIFIED},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, kind, CASE WHEN kind = 'data' THEN text END
                               ORDER BY line_no) AS nth
  FROM classified)
SELECT source_file, max(loaded_at) AS loaded_at, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'header') AS headers,
       count(*) FILTER (WHERE kind = 'blank') AS blanks,
       count(*) FILTER (WHERE kind = 'data') AS data_lines,
       count(*) FILTER (WHERE kind = 'bad') AS bad_lines,
       count(*) FILTER (WHERE kind = 'data' AND nth > 1) AS repeated_lines
FROM numbered GROUP BY source_file
"""

CSV_STAGE_ROUND_TRIP = "SELECT * FROM passengers"

DEDUPE_EXACT_ROWS = "SELECT *, count(*) AS count FROM passengers GROUP BY ALL"

CURRENT_MANIFEST_UPSERT = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY PassengerId ORDER BY loaded_at DESC) AS rn FROM passengers)
WHERE rn = 1
"""

MERGE_LANDED_LINES = f"""
WITH {_CLASSIFIED},
parsed AS (
  SELECT {_PARSED_COLUMNS}, source_file, loaded_at, line_no FROM classified WHERE kind = 'data'),
deliveries AS (
  SELECT *, NULL::INTEGER AS line_no FROM passengers
  UNION ALL BY NAME SELECT * FROM parsed)
SELECT {", ".join(_COLUMNS)}, source_file, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY PassengerId ORDER BY loaded_at DESC, line_no DESC NULLS LAST) AS rn
  FROM deliveries)
WHERE rn = 1
"""

_CHANGED = ", ".join(
    f"CASE WHEN e.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in _COLUMNS if c != "PassengerId"
)

REDELIVERY_REPORT = f"""
WITH versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY PassengerId, loaded_at) AS rn FROM passengers) WHERE rn = 1),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY PassengerId ORDER BY loaded_at) AS pos FROM versions),
pairs AS (
  SELECT l.PassengerId, e.loaded_at AS earlier_loaded_at, l.loaded_at AS later_loaded_at,
         list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed,
         (epoch_us(l.loaded_at) - epoch_us(e.loaded_at)) // 1000000 AS lag_seconds
  FROM ordered l JOIN ordered e ON l.PassengerId = e.PassengerId AND e.pos = l.pos - 1)
SELECT * FROM pairs WHERE len(changed) > 0
"""

_REASONS = """list_filter([
    CASE WHEN Survived IS NULL OR Survived NOT IN (0, 1) THEN 'label' END,
    CASE WHEN Sex IS NULL THEN 'sex_null' END,
    CASE WHEN Fare IS NULL OR isnan(Fare) THEN 'fare_missing' END,
    CASE WHEN Age IS NOT NULL AND isnan(Age) THEN 'age_nan' END], lambda x: x IS NOT NULL)"""

VALIDATE_MANIFEST = f"""
SELECT PassengerId, source_file, loaded_at, reasons FROM (
  SELECT *, {_REASONS} AS reasons FROM passengers) WHERE len(reasons) > 0
"""

VALIDATION_SUMMARY = f"""
WITH r AS (SELECT source_file, unnest({_REASONS}) AS "check" FROM passengers),
f AS (SELECT source_file, count(*) AS file_rows FROM passengers GROUP BY source_file)
SELECT r.source_file, r."check", count(*) AS rows, any_value(f.file_rows) AS file_rows
FROM r JOIN f USING (source_file) GROUP BY r.source_file, r."check"
"""

# The model's features over valid rows: index on valid rows, split means over valid rows.
_FEATURES = f"""
valid AS (SELECT * FROM passengers WHERE {_VALID}),
vocab AS (
  SELECT Sex, (row_number() OVER (ORDER BY count(*) DESC, Sex) - 1)::DOUBLE AS Sex_indexed
  FROM valid GROUP BY Sex),
prepared AS (SELECT v.*, x.Sex_indexed, {SPLIT_OF_PASSENGER} AS split FROM valid v JOIN vocab x USING (Sex)),
imputed AS (
  SELECT *, CASE WHEN Age IS NULL OR Age = 26
                 THEN avg(CASE WHEN Age <> 26 THEN Age END) OVER (PARTITION BY split)
                 ELSE Age END AS Age_replace_missings
  FROM prepared),
features AS (
  SELECT *, {_AGE_BAND.format(a="Age_replace_missings")} AS Age_replace_missings_discretized,
            {_FARE_BAND.format(f="Fare")} AS Fare_discretized
  FROM imputed)
"""

LOOKUP_PASSENGERS = f"""
WITH {_FEATURES}
SELECT PassengerId, Sex, Sex_indexed FROM prepared WHERE PassengerId IN (1, 2)
"""

PREPARE_STAGE = f"""
WITH {_FEATURES}
SELECT * FROM prepared
"""

FEATURE_STAGE = f"""
WITH {_FEATURES}
SELECT PassengerId, split, Age, Sex_indexed, Fare, Survived, Age_replace_missings,
       Age_replace_missings_discretized, Fare_discretized
FROM features
"""

FEATURE_LABEL_COUNTS = f"""
WITH {_FEATURES}
SELECT Age_replace_missings_discretized, Fare_discretized, Sex_indexed, Survived, count(*) AS rows
FROM features WHERE split = 'train' GROUP BY ALL
"""

BUCKET_SURVIVAL_RATES = f"""
WITH {_FEATURES},
long AS (
  SELECT split, 'Age_replace_missings_discretized' AS feature, Age_replace_missings_discretized AS value, Survived FROM features
  UNION ALL SELECT split, 'Fare_discretized', Fare_discretized, Survived FROM features
  UNION ALL SELECT split, 'Sex_indexed', Sex_indexed, Survived FROM features)
SELECT split, feature, value, count(*) AS rows, count(*) FILTER (WHERE Survived = 1) AS survivors,
       count(*) FILTER (WHERE Survived = 1) / count(*) AS rate
FROM long GROUP BY ALL
"""

CURRENT_OUTCOMES = """
SELECT PassengerId, Survived, reported_at, reports FROM (
  SELECT *, row_number() OVER (PARTITION BY PassengerId ORDER BY reported_at DESC) AS rn,
         count(DISTINCT reported_at) OVER (PARTITION BY PassengerId) AS reports
  FROM outcomes)
WHERE rn = 1
"""

UNSEEN_CATEGORY_REQUESTS = f"""
WITH requests AS (SELECT DISTINCT request_id, PassengerId, Sex FROM scoring_requests),
seen AS (SELECT DISTINCT Sex FROM passengers WHERE {_VALID})
SELECT request_id, PassengerId, Sex FROM requests
WHERE Sex IS NULL OR Sex NOT IN (SELECT Sex FROM seen)
"""

_SHIFT_AGE = (
    "CASE WHEN Age IS NULL OR isnan(Age) OR Age = 26 THEN NULL ELSE "
    + _AGE_BAND.format(a="Age")
    + " END"
)

REQUEST_FEATURE_SHIFT = f"""
WITH requests AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM scoring_requests) WHERE rn = 1),
train AS (SELECT * FROM passengers WHERE {_VALID} AND {SPLIT_OF_PASSENGER} = 'train'),
long AS (
  SELECT 'train' AS source, 'age' AS feature, {_SHIFT_AGE} AS band FROM train
  UNION ALL SELECT 'train', 'fare', {_FARE_BAND.format(f="Fare")} FROM train
  UNION ALL SELECT 'request', 'age', {_SHIFT_AGE} FROM requests
  UNION ALL SELECT 'request', 'fare', {_FARE_BAND.format(f="Fare")} FROM requests)
SELECT feature, band,
       count(*) FILTER (WHERE source = 'train') / (SELECT count(*) FROM train) AS train_share,
       count(*) FILTER (WHERE source = 'request') / (SELECT count(*) FROM requests) AS request_share
FROM long GROUP BY feature, band
"""

APPROX_HEAVY_TICKETS = """
SELECT Ticket, count(*) AS rows, count(*) / (SELECT count(*) FROM passengers) AS share
FROM passengers WHERE Ticket IS NOT NULL GROUP BY Ticket
HAVING count(*) >= 0.001 * (SELECT count(*) FROM passengers)
"""
