"""Find credentials in texts, and tell them from strings that merely look like one.

Candidates are long runs of letters and digits that hold a digit or are all capitals, web tokens
with their dots, passwords in addresses, and any value assigned to a credential's name. Where format
and context settle that a candidate is a secret, it is one (`is_certain`); other single words and
short numbers after such a name are none (`is_plain`). A random
forest judges each other one by its length, its changes between letters and digits, the
share of dictionary words in it, whether it stands in a path or an address, and
the words around it. The trees are compiled to column expressions, so that the
scan is one projection in the JVM: no Python, no shuffle, and documents stay
where they are.

The forest learns from labelled findings. Where nobody has reviewed any,
`labelled_by_format` marks findings in the corpus: certain ones are secrets;
numbers, words and strings in addresses or paths are not.

Null and empty texts hold no secrets. Offsets count code points.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veil.sources.checkpoints import materialize

_PASSWORD = r"(?i:passw(?:or)?d|passphrase|pwd|secret(?:[ _-]?key)?)"
_CREDENTIAL = r"(?i:passw(?:or)?d|passphrase|pwd|secret(?:[ _-]?key)?|token|api[ _-]?key|access[ _-]?key|credential|auth|bearer|private[ _-]?key)"
_OTHER = r"(?i)(?:sha-?[0-9]*|md5|commit|checksum|digest|uuid|guid|order|invoice|card|phone|isbn|version|serial)"
#: Between a name and its value.
_IS = r"[\"'`]?[ \t]{0,4}[:=]{1,2}>?[ \t]{0,4}"
_ADDRESS = r"[A-Za-z][A-Za-z0-9+.-]{0,20}://"

#: The password in an address such as scheme://user:password@host.
_IN_ADDRESS = r"(?<=:)(?<=://[^\s/:@\"'<>]{0,256}:)[^\s/\"'<>]+(?=@)"
#: A quoted value of a credential's name; a password may hold spaces.
_QUOTED = "|".join(
    rf"(?<={q})(?<={name}{_IS}{q})(?!{_ADDRESS})(?:[^{q}\\{space}]|\\[^\r\n])++(?={q})" for q in "\"'`" for name, space in ((_PASSWORD, r"\r\n"), (_CREDENTIAL, r"\s"))
)
#: A value without quotes, up to a space, a quote or the next name; neither a call, a variable nor an address.
_BARE = (
    rf"(?<=[:=> \t])(?<=[:=>][ \t]{{0,4}})(?<={_CREDENTIAL}{_IS})(?!{_ADDRESS}|[A-Za-z_][A-Za-z0-9_.]*+[(\[]|\$[{{(A-Z]|\{{\{{|%[sd(]|[:=>\\])"
    r"(?:[^\s\"'`<>,;&.:]|[.:](?![\s\"'`<>]|$)|[,;&](?![\s\"'`<>]|$|[A-Za-z0-9_.-]{0,64}[=:(]))++"
)
#: A whole run of at least 16 characters with a digit, or 16 capitals at its start, with further runs after dots; or a web token.
_RUN = (
    r"eyJ[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]*+){1,3}\.[A-Za-z0-9_-]++"
    r"|(?:SG\.)?(?=[A-Za-z+/_-]*+[0-9]|[A-Z]{16})[A-Za-z0-9+/_-]{16,}+(?:(?:\.[A-Za-z0-9_-]{3,}+){0,3}\.[A-Za-z0-9_-]{16,}+)?={0,2}"
)
#: What may be a credential.
CANDIDATE = rf"(?<![A-Za-z0-9+/_-])(?:{_IN_ADDRESS}|{_QUOTED}|{_BARE}|{_RUN})"
#: Characters of context on each side.
CONTEXT = 40
#: Characters before a password in an address, back to the scheme.
ADDRESS_CONTEXT = 260
#: Findings of each label that the forest learns from.
TRAINING_FINDINGS = 20_000
#: Words that people use in names and placeholders, seldom in generated keys.
DICTIONARY = (
    "access account address admin api app article auth class client code config content data default demo docs dummy "
    "email example file from github group home html http image index item key lib license local login main message "
    "model module name null number package page password path post private product project public query release report "
    "root sample script secret server service session source static string system table temp test text token type "
    "update upload user value version with your"
).split()

_ISSUED = r"^(?:AKIA[0-9A-Z]{16}|ASIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}|SG\.[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}|(?:[A-Za-z0-9+/_-]*/)?eyJ[A-Za-z0-9_-]+(?:\.[A-Za-z0-9_-]*){2,4})$"

FEATURES = ("size", "changes", "distinct_share", "digit_share", "upper_share", "word_share", "in_path", "credential_near", "credential_next", "other_near", "quoted")


def _share(part: Column, size: Column) -> Column:
    return F.length(part) / size


def features(secret: Column, before: Column, after: Column) -> dict[str, Column]:
    """The numbers that describe a candidate between two pieces of context."""
    size = F.length(secret)
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(secret, "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    values = {
        "size": size,
        "changes": (F.length(classes) - 1) / size,
        # a run has at most 64 different characters, however long it is
        "distinct_share": F.size(F.array_distinct(F.split(secret, ""))) / F.least(size, F.lit(64)),
        "digit_share": _share(F.regexp_replace(secret, "[^0-9]", ""), size),
        "upper_share": _share(F.regexp_replace(secret, "[^A-Z]", ""), size),
        "word_share": 1 - _share(F.regexp_replace(F.lower(secret), "|".join(DICTIONARY), ""), size),
        "in_path": before.rlike(r"[/\\.@]$") | after.rlike(r"^[/\\@]|^\.[A-Za-z]") | secret.contains("//"),
        "credential_near": (before.rlike(_CREDENTIAL) | after.rlike(_CREDENTIAL)),
        "credential_next": before.rlike(_CREDENTIAL + _IS + "[\"'`]?$"),
        "other_near": before.rlike(_OTHER + r"\W{0,4}$"),
        "quoted": before.rlike("[\"'`]$"),
    }
    return {name: value.cast("double") for name, value in values.items()}


def is_certain(secret: Column, before: Column, after: Column, given: Column | dict[str, Column]) -> Column:
    """Whether format and context alone make a candidate a secret.

    So are keys with an issuer's prefix, web tokens, passwords in addresses, and
    values assigned to a credential's name that don't read like words.
    """
    assigned, wordless = given["credential_next"] == 1, given["word_share"] < 0.5
    password = before.rlike(_PASSWORD + _IS + "[\"'`]?$") & (F.length(secret) >= 4)
    drawn = secret.rlike("[0-9]") & secret.rlike("[A-Za-z]") & (F.length(secret) >= 8)
    return (
        secret.rlike(_ISSUED)
        | (after.startswith("@") & before.rlike(r"://[^\s/:@]*:$"))
        | (password & (secret.rlike(r"[^A-Za-z_.\s-]") | (wordless & before.rlike("[\"'`]$|[^\\s=]=$"))))
        | (assigned & wordless & (drawn | (F.length(secret) >= 16)))
    )


def is_plain(secret: Column, given: Column | dict[str, Column]) -> Column:
    """Whether a value assigned to a credential's name is just a word or number, as in "the secret: nobody knows"."""
    return (given["credential_next"] == 1) & secret.rlike("^(?:[A-Za-z]{1,15}|[0-9]{1,15})$")


def _texts_between(text: Column) -> Column:
    """Text before, between and after the candidates: one more than there are candidates."""
    return F.split(text, CANDIDATE, -1)


def _candidates(between: Column, found: Column) -> Column:
    """Each candidate with its number and its context."""

    def one(secret: Column, k: Column) -> Column:
        # a name before a value, or a user before a password, may itself be a candidate
        before, after = F.concat(F.coalesce(F.get(found, k - 1), F.lit("")), F.element_at(between, k + 1)), F.element_at(between, k + 2)
        size = F.when(before.endswith(":") & after.startswith("@"), ADDRESS_CONTEXT).otherwise(CONTEXT)
        return F.struct(k.alias("k"), secret.alias("secret"), F.right(before, size).alias("before"), F.left(after, F.lit(CONTEXT)).alias("after"))

    return F.transform(found, one)


def findings(documents: DataFrame, text: str = "text") -> DataFrame:
    """`secret`, `before` and `after` of every candidate in the documents."""
    body = F.col(f"`{text}`").cast("string")
    parts = documents.select(_texts_between(body).alias("between"), F.regexp_extract_all(body, F.lit(CANDIDATE), F.lit(0)).alias("found"))
    each = parts.select(F.explode_outer(_candidates(F.col("between"), F.col("found"))).alias("c"))
    return each.where("c is not null").select("c.secret", "c.before", "c.after")


def labelled_by_format(found: DataFrame) -> DataFrame:
    """Findings with a `label` where their format or context settles it; the others are left out."""
    given = features(F.col("secret"), F.col("before"), F.col("after"))
    secret = is_certain(F.col("secret"), F.col("before"), F.col("after"), given)
    in_path = (given["in_path"] == 1) & ~F.col("secret").contains(".")
    harmless = (given["digit_share"] == 1) | in_path | (given["word_share"] >= 0.5) | (given["other_near"] == 1) | is_plain(F.col("secret"), given)
    return found.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label is not null")


class Forest:
    """A fitted random forest as a column expression."""

    def __init__(self, model: RandomForestClassificationModel | float):
        self.trees = [] if isinstance(model, float) else [t._call_java("rootNode") for t in model.trees]
        self.constant = model if isinstance(model, float) else 0.0

    def score(self, given: Column) -> Column:
        """Share of the trees that call a candidate, given as a struct of its features, a secret."""

        def vote(node) -> Column:
            if node.subtreeDepth() == 0:
                return F.lit(float(node.prediction()))
            split = node.split()
            left, right = vote(node.leftChild()), vote(node.rightChild())
            return F.when(given[FEATURES[split.featureIndex()]] <= split.threshold(), left).otherwise(right)

        votes = [vote(tree) for tree in self.trees]
        return sum(votes[1:], votes[0]) / len(votes) if votes else F.lit(self.constant)


def train(labelled: DataFrame, trees: int = 20, depth: int = 5, seed: int = 7) -> Forest:
    """Fit a forest to labelled findings (`secret`, `before`, `after`, `label`), at most TRAINING_FINDINGS of either label.

    With only one label, or none, the forest always gives that label, or 0.
    """
    # written once, as each label is drawn from it
    known = materialize(labelled.select("secret", "before", "after", "label").distinct())
    order = [F.xxhash64("secret", "before"), "secret", "before", "after"]
    drawn = [known.where(F.col("label") == k).orderBy(*order).limit(TRAINING_FINDINGS) for k in (0, 1)]
    rows = drawn[0].union(drawn[1])
    given = features(F.col("secret"), F.col("before"), F.col("after"))
    rows = rows.select("label", *[v.alias(k) for k, v in given.items()]).persist()
    labels = [r[0] for r in rows.select("label").distinct().collect()]
    try:
        if len(labels) < 2:
            return Forest(float(labels[0]) if labels else 0.0)
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
        return Forest(RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(vectors))
    finally:
        rows.unpersist()


def train_on(documents: DataFrame, text: str = "text") -> Forest:
    """Fit a forest to the corpus's own findings, labelled by format."""
    return train(labelled_by_format(findings(documents, text)))


def _judged(documents: DataFrame, forest: Forest, text: str) -> DataFrame:
    """`row` (the document), `between`, `found` and `judged` (each candidate with its score)."""
    body = F.col(f"`{text}`").cast("string")
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    parts = documents.select(row, _texts_between(body).alias("between"), F.regexp_extract_all(body, F.lit(CANDIDATE), F.lit(0)).alias("found"))
    given = F.transform(
        _candidates(F.col("between"), F.col("found")),
        lambda c: F.struct(*[c[n].alias(n) for n in ("k", "secret", "before", "after")], *[v.alias(n) for n, v in features(c.secret, c.before, c.after).items()]),
    )

    def score(c: Column) -> Column:
        return F.when(is_certain(c.secret, c.before, c.after, c), 1.0).when(is_plain(c.secret, c), 0.0).otherwise(forest.score(c))

    scored = F.transform("given", lambda c: F.struct(c.k.alias("k"), c.secret.alias("secret"), score(c).alias("score")))
    return parts.withColumn("given", given).select("row", "between", "found", scored.alias("judged"))


def secrets(documents: DataFrame, forest: Forest, text: str = "text", threshold: float = 0.5, column: str = "secrets") -> DataFrame:
    """The documents with their secrets added: `start`, `length`, `secret` and `score` of each."""

    def characters(texts: Column) -> Column:
        return F.aggregate(texts, F.lit(0).cast("long"), lambda n, t: n + F.length(t))

    def placed(c: Column) -> Column:
        start = characters(F.slice("between", 1, c.k + 1)) + characters(F.slice("found", 1, c.k))
        return F.struct(start.alias("start"), F.length(c.secret).alias("length"), c.secret.alias("secret"), c.score.alias("score"))

    found = F.transform(F.filter("judged", lambda c: c.score >= threshold), placed)
    kept = [F.col(f"row.`{c}`") for c in documents.columns if c != column]
    return _judged(documents, forest, text).select(*kept, F.coalesce(found, F.array()).alias(column))


def without_secrets(documents: DataFrame, forest: Forest, text: str = "text", threshold: float = 0.5, replacement: str = "[secret]") -> DataFrame:
    """The documents with each secret replaced; other columns and clean texts stay as they are."""
    said = F.transform("judged", lambda c: F.when(c.score >= threshold, F.lit(replacement)).otherwise(c.secret))
    joined = F.array_join(F.flatten(F.transform(F.arrays_zip(F.col("between").alias("b"), said.alias("s")), lambda x: F.array(x.b, F.coalesce(x.s, F.lit(""))))), "")
    any_secret = F.exists("judged", lambda c: c.score >= threshold)
    columns = [F.when(any_secret, joined).otherwise(F.col(f"row.`{c}`")).alias(c) if c == text else F.col(f"row.`{c}`") for c in documents.columns]
    return _judged(documents, forest, text).select(*columns)
