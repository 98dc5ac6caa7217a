"""Secret scanning with a random forest that removes false alarms.

A broad pattern finds candidates: long runs of letters, digits and a few signs
with a digit among them, runs with a prefix that providers give to their keys,
and whatever is assigned to a name like password or token. Most of them are no
secrets, so a random forest, trained on labelled findings, judges each by its
length, its changes between character classes, how much of it a dictionary
explains, whether it is part of a path and which words stand before it. A value
is judged at each of its places. Everything runs in Spark SQL functions and
Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm.tables import free_name

#: Prefixes that providers give to their keys.
_PREFIXES = "AKIA|ASIA|ghp_|gho_|xox[bp]-|sk_live_|AIza"
_ISSUED = f"^({_PREFIXES})"
#: Words that introduce a credential.
_WORDS = r"token|secret|passw|pwd|api.?key|access.?key|auth(?!ors?\b|ority)|bearer|credential"
_ANNOUNCED = rf"(?i)({_WORDS})[^\n]{{0,12}}$"
#: A password's name and the sign that assigns it.
_PASSWORD = r"(?i)(passw|pwd)[^\n]{0,12}[=:][^\n]{0,3}$"
#: What stands where a value would: empty values, types, remarks, calls and references.
_STAND_IN = (
    r"(?i)^(none|null|true|false|string|required|optional|invalid|missing|incorrect|password|secret|undefined)\W*$"
    r"|[(\[{}$%]|^[a-z_]+\.[a-z_.]+$"
)

_RUN = "A-Za-z0-9_+/-"
_LONG = rf"(?=[A-Za-z_+/-]*[0-9])(?:[{_RUN}]{{16,}}={{0,2}}|[{_RUN}]{{14,15}}==?)"
_SIGN = r"[=:]>?\s{0,2}[\"']?"
_ASSIGNED = (
    rf"(?<=[=:>\s\"'])(?<={_SIGN}|[Bb]earer\s)(?<=(?i:{_WORDS})[\w\"' -]{{0,12}}{_SIGN}|[Bb]earer\s)"
    r"(?![Bb]earer\s)[^\s\"'<>,;=:][^\s\"'<>,;]{5,}"
)
#: The password in an address such as ``scheme://user:password@host``.
_LOGIN = r"(?<=:)(?<=://[^\s:/@]{1,40}:)[^\s:/@]{4,}(?=@)"
CANDIDATE = rf"{_LOGIN}|(?<![{_RUN}])(?:{_LONG}|(?:{_PREFIXES})[{_RUN}]{{12,}})|{_ASSIGNED}"

_DICTIONARY = "(the|and|ing|tion|ment|linux|lib|usr|home|index|static|image|version|file|data|http|www|com|org|test|src|main|user|page|news)"

#: Numbers that describe a candidate ``value`` with the text ``before`` it.
FEATURES = {
    "length": "length(value)",
    "digits": "regexp_count(value, '[0-9]') / length(value)",
    "upper": "regexp_count(value, '[A-Z]') / length(value)",
    "changes": "regexp_count(value, '[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])') / length(value)",
    "variety": "size(array_distinct(split(value, ''))) / length(value)",
    "not_hex": "regexp_count(value, '[^0-9a-fA-F]') / length(value)",
    "dictionary": f"1 - length(regexp_replace(lower(value), '{_DICTIONARY}', '')) / length(value)",
    "path": r"cast(value rlike '/.*/' or before rlike '[/.@:]$' as int)",
    "dashes": "regexp_count(value, '-')",
    "announced": f"cast(before rlike r'{_ANNOUNCED}' as int)",
    "issued": f"cast(value rlike '{_ISSUED}' as int)",
    "password": f"cast(before rlike r'{_PASSWORD}' as int)",
    "stand_in": f"cast(value rlike r'{_STAND_IN}' as int)",
    "login": r"cast(before rlike '://[^\s:/@]+:$' as int)",
    "encoded": "cast(before rlike 'base64, ?$' as int)",
    "plain": r"cast(value rlike '^[A-Za-z]?[a-z-]*[.!?)]*$' as int)",
}


def row_key() -> Column:
    """Key of a document: equal only for rows with the same id and text."""
    return F.xxhash64("doc_id", "text")


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return ``key, value, before`` for each place of a candidate in each text;
    ``before`` is the end of what stands before it, up to 40 characters."""
    parts = docs.select(
        row_key().alias("key"),
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"),
        F.split("text", CANDIDATE, -1).alias("gaps"),
    )
    before = "right(concat(right(coalesce(get(gaps, i - 1), ''), 40), coalesce(get(values, i - 1), ''), right(gaps[i], 40)), 40)"
    return parts.select("key", F.expr(f"inline(transform(values, (v, i) -> struct(v as value, {before} as before)))"))


def example_findings(spark: SparkSession, each: int = 300) -> DataFrame:
    """Labelled findings ``value, before, label`` made by rule from hashes of
    running numbers: credentials in assignments and with issued prefixes, and
    the false alarms that look like them. None is a real credential."""
    numbers = spark.range(each).select("id", F.sha2(F.col("id").cast("string"), 256).alias("h"))
    letters = "translate(substring(h, 1, 6 + id % 6), '0123456789', 'ghijklmnop')"
    mixed = "translate(base64(unhex(h)), '0123456789+/=', 'abcdefghijKLM')"
    stand_ins = "'None', 'required', 'getpass()', 'os.environ', '${PASSWORD}', 'string', 'self.password', 'invalid'"
    kinds = [
        ("substring(h, 1, 40)", "'token = \"'", 1),
        ("substring(base64(unhex(h)), 1, 32)", "'secret_key: '", 1),
        ("substring(upper(h), 1, 40)", "'TOKEN = \"'", 1),
        ("concat('AKIA', upper(translate(substring(base64(unhex(h)), 1, 16), '+/=', 'XYZ')))", "'some words of '", 1),
        ("concat('ghp_', translate(substring(base64(unhex(h)), 1, 36), '+/=', 'xyz'))", "'some words of '", 1),
        ("substring(base64(unhex(h)), 1, 6 + id % 10)", "'password = '", 1),
        ("concat(substring(h, 1, 5 + id % 6), '!')", "'pwd: \"'", 1),
        (letters, "'password = '", 1),
        ("substring(h, 1, 8 + id % 8)", "'api_key = \"'", 1),
        (f"substring({mixed}, 1, 10 + id % 30)", "'token: '", 1),
        (f"substring({mixed}, 1, 5 + id % 12)", "'see sql://reader:'", 1),
        ("substring(base64(unhex(concat(h, h, h))), 1, 60 + id % 60)", "'src=\"data:image/png;base64,'", 0),
        (letters, "elt(1 + id % 3, 'token: ', 'the secret: ', 'auth = ')", 0),
        ("cast(100000 + id * 977 as string)", "'tokens: '", 0),
        (f"elt(1 + id % 8, {stand_ins})", "elt(1 + id % 3, 'password = ', 'token: ', 'pwd=')", 0),
        ("substring(h, 1, 40)", "'merged in commit '", 0),
        ("substring(translate(h, 'abcdef', '123456'), 1, 16)", "'some words of '", 0),
        ("substring(translate(h, 'abcdef', '123456'), 1, 20)", "'order number '", 0),
        ("regexp_replace(substring(h, 1, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')", "'request id '", 0),
        ("concat('/usr/lib/python3/', substring(h, 1, 6), '/index')", "'see '", 0),
        ("concat('version-data-file-', substring(h, 1, 2), '-1')", "'the '", 0),
    ]
    kinds = F.array(*(F.struct(F.expr(v).alias("value"), F.expr(b).alias("before"), F.lit(y).alias("label")) for v, b, y in kinds))
    return numbers.select(F.inline(kinds))


def _described(findings: DataFrame) -> DataFrame:
    numbers = findings.withColumns({f"f_{name}": F.expr(rule).cast("double") for name, rule in FEATURES.items()})
    return VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="features").transform(numbers)


def train(findings: DataFrame, trees: int = 30, depth: int = 6) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings ``value, before, label`` (0 or 1)."""
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="sqrt")
    return forest.fit(_described(findings))


def scan(docs: DataFrame, model: RandomForestClassificationModel, least: float = 0.5) -> DataFrame:
    """Return ``key, n_candidates, secrets`` for each text with a candidate.
    ``secrets`` are its candidates, longest first, that the forest gives a
    probability of at least ``least`` at one of their places."""
    judged = model.transform(_described(find_candidates(docs)))
    judged = judged.groupBy("key", "value").agg(F.max(vector_to_array("probability")[1]).alias("p"))
    secret = F.when(F.col("p") >= least, F.struct((-F.length("value")).alias("n"), "value"))
    return judged.groupBy("key").agg(
        F.count("*").alias("n_candidates"), F.sort_array(F.collect_list(secret))["value"].alias("secrets")
    )


def secrets_by_document(docs: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """Return ``doc_id, n_candidates, n_secrets, secrets`` per row of ``docs``
    (``doc_id``, ``text``). A null or empty text has no candidates."""
    found = scan(docs, model)
    joined = docs.select("doc_id", row_key().alias("key")).join(found, "key", "left")
    secrets = F.coalesce("secrets", F.array().cast("array<string>"))
    counts = F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates")
    return joined.select("doc_id", counts, F.size(secrets).cast("bigint").alias("n_secrets"), secrets.alias("secrets"))


def redact(docs: DataFrame, model: RandomForestClassificationModel, mask: str = "[secret]") -> DataFrame:
    """Rows of ``docs`` with ``mask`` at each place where a secret was found in
    ``text``. The same letters within other words, other columns and other rows
    stay as they are."""
    key, secrets = free_name(docs, "row_key"), free_name(docs, "secrets")
    found = scan(docs, model).where(F.size("secrets") > 0).select(F.col("key").alias(key), F.col("secrets").alias(secrets))
    gaps, values = F.split("text", CANDIDATE, -1), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    shown = F.transform(values, lambda value: F.when(F.array_contains(secrets, value), mask).otherwise(value))
    clean = F.array_join(F.zip_with(gaps, shown, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    joined = docs.withColumn(key, row_key()).join(found, key, "left")
    return joined.withColumn("text", F.when(F.col(secrets).isNull(), F.col("text")).otherwise(clean)).select(
        *(F.col(f"`{name}`") for name in docs.columns)
    )
