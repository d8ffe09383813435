"""Finds credentials in documents and tells them from look-alikes with a random forest.

A candidate is a long run of credential characters with a digit in it, or whatever is assigned to a word like
"password", however short and whatever its characters.  Its features are its length, how
often it changes between kinds of characters, how much of it common words cover, whether it is part of a
path, and the words before it.  The forest is trained on labelled findings and then written out as one
column expression, so documents are scanned where they are read.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHORTEST = 16
TREES, DEPTH = 24, 5
MASK = "[SECRET]"

_VALUE = rf"[A-Za-z0-9+/_-]{{{SHORTEST},}}={{0,2}}"
_CANDIDATE = rf"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9]){_VALUE}"
# Up to three words and the marks between them, then the candidate.
_FINDING = rf"(?:[A-Za-z_]{{1,24}}[ \t]{{1,3}}){{0,2}}(?:[A-Za-z_]{{1,24}})?[\"'`]?[ \t]{{0,2}}[=:@/.#]{{0,2}}[ \t]{{0,2}}[\"'`]?{_CANDIDATE}"

# Words that are assigned credentials; the value is what the quotes hold, else what follows without a space.
_KEY = r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|api_?key|access_?key|private_?key|credentials?)[A-Za-z0-9_]{0,20}[\"'`]?[ \t]{0,3}(?::=|[=:])[ \t]{0,3}"
_ASSIGNED = rf"{_KEY}(?:\"[^\"\n]+\"|'[^'\n]+'|[^\s\"'`,;]+)"

# Words that names, paths and placeholders are made of.
DICTIONARY = (
    "account admin application array author backup base bucket build cache change client cloud common commit config "
    "connection content count create data date default delete demo device document domain download dummy event example "
    "file filter folder format function group handler header home host image import index input insert item label layer "
    "library list local manager member message method model module name network node number object order output package "
    "page parent path placeholder point policy private process product profile project public query read record release "
    "report request resource response result return sample schema script search select server service session setting "
    "source stage start state status storage stream string style system table target task template test text thread time "
    "title total type update upload user utils value version view window worker write your here this with from after get "
    "set key token secret password xxxx 0000 1234"
).split()

# Words before a value that speak for a credential, and words that speak for something public.
SECRET_WORDS = "token|secret|passw|pwd|api_?key|apikey|access_?key|auth|credential|bearer|private_?key"
PUBLIC_WORDS = "commit|sha|checksum|hash|digest|md5|uuid|revision|version|build|order|invoice|isbn|card|phone|example|id"

FEATURES = ["length", "changes", "case_changes", "digits", "distinct", "words", "path", "secret_word", "public_word", "assigned", "symbols", "spaces"]


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def features(finding: Column) -> list[Column]:
    """The values of ``FEATURES`` for a finding: the words before a candidate and the candidate."""
    value = value_of(finding)
    before = F.lower(_before(finding))
    size = F.length(value).cast("double")
    return [
        size,
        _count(value, r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])") / size,
        _count(value, r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])") / size,
        _count(value, "[0-9]") / size,
        F.size(F.array_distinct(F.split(value, ""))) / F.least(size, F.lit(36.0)),
        1 - F.length(F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")) / size,
        _count(value, "/") / size + before.rlike(r"[/.@#][\"'`]?$").cast("double"),
        before.rlike(SECRET_WORDS).cast("double"),
        before.rlike(rf"(?:^|[^a-z])(?:{PUBLIC_WORDS})(?:[^a-z]|$)").cast("double"),
        before.rlike(r"[=:][ \t]*[\"'`]?$").cast("double"),
        _count(value, "[^A-Za-z0-9]") / size,
        _count(value, " "),
    ]


def _is_long(finding: Column) -> Column:
    return finding.rlike(rf"^(?:{_FINDING})$")


def _before(finding: Column) -> Column:
    """A finding up to its value, with the opening quote."""
    return F.when(_is_long(finding), F.regexp_replace(finding, rf"{_CANDIDATE}$", "")).otherwise(F.regexp_extract(finding, rf"^{_KEY}[\"']?", 0))


def value_of(finding: Column) -> Column:
    """The candidate at the end of a finding."""
    assigned = F.regexp_replace(F.regexp_replace(finding, rf"^{_KEY}[\"']?", ""), r"[\"']$", "")
    return F.when(_is_long(finding), F.regexp_extract(finding, rf"({_CANDIDATE})$", 1)).otherwise(assigned)


def made_up_findings(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Labelled findings to train on: ``finding`` and ``is_secret``.

    All are made up: values come from digests of the row number, in the places where credentials and
    their look-alikes usually stand.
    """
    seed = F.col("id").cast("string")
    hexa, other = F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("b")), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(hexa)), "[+/=]", "7")

    def pick(values: list[str], shift: int) -> Column:
        place = F.pmod(F.col("id") * 31 + shift, F.lit(len(values))) + 1
        return F.element_at(F.array(*map(F.lit, values)), place.cast("int"))

    def word(shift: int) -> Column:
        return pick(DICTIONARY[:100], shift)

    key = pick(["token", "api_key", "secret", "password", "auth token", "access_key", "client_secret"], 0)
    uuid = F.regexp_replace(F.substring(hexa, 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    digits = F.rpad(F.regexp_replace(hexa, "[a-f]", ""), 16, "4")
    secrets = [
        F.concat(key, F.lit(' = "'), F.substring(hexa, 1, 40)), F.concat(key, F.lit(": "), F.substring(mixed, 1, 32)),
        F.concat(key, F.lit("="), mixed), F.concat(F.lit("bearer "), mixed), F.concat(key, F.lit(" = '"), F.substring(other, 1, 32)),
        F.concat(word(5), F.lit(" "), key, F.lit(' = "'), F.substring(other, 1, 40)), F.concat(F.lit("AKIA"), F.upper(F.substring(mixed, 1, 16))),
    ]
    others = [
        F.concat(F.lit("commit "), F.substring(hexa, 1, 40)), F.concat(F.lit("sha: "), hexa), F.concat(F.lit("id = "), uuid),
        F.substring(digits, 1, 16), F.concat(word(1), F.lit(" "), F.substring(digits, 1, 16)),
        F.concat(word(1), F.lit(" = "), word(2), F.initcap(word(3)), F.initcap(word(4)), F.col("id") % 10, F.lit("Value")),
        F.concat(F.lit("/"), word(1), F.lit("/"), word(2), F.lit("/"), word(3), F.col("id") % 10, F.lit("/"), word(4)),
        F.concat(key, F.lit(' = "your_'), word(1), F.lit("_token_1234")), F.concat(key, F.lit(' = "xxxxxxxxxxxx0000xxxx')),
    ]
    letters = F.translate(other, "0123456789", "ghijklmnop")
    name = pick(["password", "passwd", "pwd", "db_password", "passphrase", "secret", "Password"], 7)

    def random_word(at: int) -> Column:
        return F.substring(letters, at, 5 + at % 4)

    secrets += [
        F.concat(name, F.lit(' = "'), F.initcap(random_word(1)), F.col("id") % 9000 + 1000, F.lit('!"')),
        F.concat(name, F.lit(": "), random_word(9), pick(["$", "!", "#", "@", "%"], 3), F.substring(mixed, 1, 4)),
        F.concat(name, F.lit(" = '"), F.concat_ws(" ", *[random_word(i) for i in (1, 10, 19, 30)]), F.lit("'")),
        F.concat(name, F.lit("="), F.substring(mixed, 1, 9)),
    ]
    others += [
        F.concat(name, F.lit(": "), word(2)), F.concat(name, F.lit(": "), random_word(9)), F.concat(name, F.lit(' = "your '), word(2), F.lit(' here"')),
        F.concat(name, F.lit(" = "), pick(["None", "null", "true", "false", "str", "string", "required", "********", "..."], 5)),
        F.concat(name, F.lit(" = "), word(3), pick(["()", ".get()", "[0]", "_value"], 1)),
        F.concat(name, F.lit(' = "'), pick(["<", "${", "{{", "%("], 2), word(4), pick([">", "}", "}}", ")s"], 2), F.lit('"')),
    ]
    kinds = [(f, 1.0) for f in secrets] + [(f, 0.0) for f in others]
    kind = F.element_at(F.array(*[F.struct(f.alias("finding"), F.lit(y).alias("is_secret")) for f, y in kinds]), (F.pmod(F.xxhash64("id"), F.lit(len(kinds))) + 1).cast("int"))
    return spark.range(rows).select(kind.alias("k")).select("k.*")


def train_forest(labelled: DataFrame) -> list[str]:
    """Fit the forest to ``finding`` and ``is_secret`` (0 or 1) and return each tree as text.

    A leaf holds the share of credentials among its findings, so the mean over the trees is a score.
    """
    rows = labelled.filter(F.col("finding").rlike(rf"^(?:{_FINDING}|{_ASSIGNED})$"))
    rows = rows.select(F.col("is_secret").cast("double").alias("label"), *[f.alias(n) for n, f in zip(FEATURES, features(F.col("finding")), strict=True)])
    forest = RandomForestRegressor(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="sqrt", seed=11)
    model = forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    return [tree.toDebugString for tree in model.trees]


def _tree_score(lines: list[str], values: list[Column]) -> Column:
    """The column expression of one tree, from its lines ``If (feature n <= x)``, ``Else`` and ``Predict: y``."""
    line = lines.pop(0)
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    number, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    yes = _tree_score(lines, values)
    lines.pop(0)  # Else
    return F.when(values[int(number)] <= float(limit), yes).otherwise(_tree_score(lines, values))


def forest_score(trees: list[str], values: list[Column]) -> Column:
    """The mean over all trees for the given feature values."""
    scores = [_tree_score([line.strip() for line in tree.splitlines()[1:] if line.strip()], values) for tree in trees]
    return reduce(lambda a, b: a + b, scores) / len(scores)


def _secrets(text: Column, trees: list[str], threshold: float) -> Column:
    """Array of the distinct findings that the forest takes for credentials.

    Each has its ``value`` and ``score``, and what to replace in the text: a long value wherever
    it stands (``old``), a short one only behind its key, so ``masked`` keeps the key.
    """
    found = F.when(text.rlike(rf"{_CANDIDATE}|{_KEY}"), F.array_distinct(F.regexp_extract_all(text, F.lit(f"({_FINDING}|{_ASSIGNED})"), F.lit(1))))
    described = F.transform(found, lambda f: F.struct(f.alias("finding"), value_of(f).alias("value"), F.array(*features(f)).alias("features")))
    scored = F.transform(
        described,
        lambda x: F.struct(
            x["finding"].alias("finding"), x["value"].alias("value"),
            forest_score(trees, [x["features"][i] for i in range(len(FEATURES))]).alias("score"),
        ),
    )
    kept = F.filter(scored, lambda x: x["score"] >= threshold)

    def with_mask(x: Column) -> Column:
        whole = F.length(x["value"]) >= SHORTEST
        quote = F.regexp_extract(x["finding"], r"[\"']$", 0)
        return F.struct(
            x["value"].alias("value"), x["score"].alias("score"), F.when(whole, x["value"]).otherwise(x["finding"]).alias("old"),
            F.when(whole, F.lit(MASK)).otherwise(F.concat(_before(x["finding"]), F.lit(MASK), quote)).alias("masked"),
        )

    return F.coalesce(F.transform(kept, with_mask), F.array().cast("array<struct<value:string,score:double,old:string,masked:string>>"))


def find_secrets(docs: DataFrame, trees: list[str], threshold: float = 0.5) -> DataFrame:
    """One row for each credential of a document: ``doc_id``, ``value_sha256``, ``n_chars`` and ``score``.

    Values are given as digests, so the result can be shared.  A value that stands several times after
    the same words counts once.  NULL and empty texts have none; repeated rows give theirs each; other columns are ignored.
    """
    found = docs.select("doc_id", F.explode(_secrets(F.col("text"), trees, threshold)).alias("s"))
    return found.select("doc_id", F.sha2("s.value", 256).alias("value_sha256"), F.length("s.value").alias("n_chars"), "s.score")


def mask_secrets(docs: DataFrame, trees: list[str], threshold: float = 0.5) -> DataFrame:
    """All documents with their columns, each credential in ``text`` replaced by ``[SECRET]``.

    ``n_chars``, where the table has it, follows the new text.
    """
    text = docs["text"]
    masked = F.aggregate(_secrets(text, trees, threshold), text, lambda t, s: F.replace(t, s["old"], s["masked"]))
    out = docs.withColumn("text", masked)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
