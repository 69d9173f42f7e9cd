"""Finding credentials in text, with a random forest that sorts out false alarms.

All work is done with Spark's own functions and its machine-learning library in the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..storage import materialize

# Characters of keys, tokens and encoded bytes, and the padding that may close them.
_KEY, _PADDING = r"[A-Za-z0-9+/_\-]", r"(?:={1,2}(?![A-Za-z0-9+/=_\-]))?"
# A name that ends in a word for credentials, with the sign that gives it a value.
_NAME = rf"""{_KEY}*(?i:key|secret|token|pass|passw(?:or)?d|passphrase|pwd|auth|credentials?|bearer)["']?[ \t]*[=:][ \t]*["']?"""
# Passwords have other characters too; a value ends at a blank, quote, bracket or separator.
_INSIDE = r"""\s"'`<>,;&?=:(){}\[\]"""
_VALUE = rf"[^{_INSIDE}]*[^{_INSIDE}.]"
# The login of a connection string, up to its password, which ends before the host's @.
_LOGIN, _LOGIN_PASSWORD = r"""[A-Za-z][A-Za-z0-9+.\-]{1,30}+://[^\s/:@"']*:""", r"""[^\s/@"'<>]+(?=@)"""
# A signed web token: three parts with dots between them.
_SIGNED = r"eyJ[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+"
# A candidate is such a value or password, of any length, a signed token, or a run of 16 or more key characters.
_CANDIDATE = (
    rf"(?<!{_KEY})(?:({_LOGIN})({_LOGIN_PASSWORD})|((?:{_NAME}){{1,3}})({_VALUE}{_PADDING})|({_SIGNED}|{_KEY}{{16,}}{_PADDING}))"
)
# Words that tend to stand before a credential, and before what only looks like one.
_SECRET_WORDS = "(?i)(key|secret|token|passw|pwd|auth|credential|bearer)"
_OTHER_WORDS = "(?i)(example|sample|dummy|hash|sha|md5|uuid|commit|checksum|digest)"
_START, _END = "\x01", "\x02"
# Of shorter credentials nothing is shown, and no hash that could be tried out.
_SHOWN_FROM = 16
FEATURES = ("length", "digits", "capitals", "digit_changes", "case_changes", "known_words", "path", "secret_word", "other_word", "assigned")


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Whatever may be a credential: doc_id, place (from 1), candidate, and the text before and after.

    These are all runs of 16 or more key characters, and the values of any length that follow
    a name like password, token or key with ``=`` or ``:``, or stand as password in a connection
    string. A signed web token is one candidate. Null and empty texts have none. Marks that the search itself sets are taken out of the text first.
    """
    marked = F.regexp_replace(F.translate(docs[text_col], _START + _END, ""), _CANDIDATE, f"$1$3{_START}$2$4$5{_END}")
    parts = docs.select(docs[id_col].alias("doc_id"), F.split(marked, _START, -1).alias("parts")).where("size(parts) > 1")
    beyond = lambda part: F.substring_index(part, _END, -1)
    found = F.transform(
        F.sequence(F.lit(1), F.size("parts") - 1),
        lambda i: F.struct(
            i.alias("place"),
            F.substring_index(F.get("parts", i), _END, 1).alias("candidate"),
            F.right(beyond(F.get("parts", i - 1)), F.lit(40)).alias("before"),
            F.left(beyond(F.get("parts", i)), F.lit(20)).alias("after"),
        ),
    )
    return parts.select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")


def common_words(docs: DataFrame, text_col: str = "text", most: int = 400) -> list[str]:
    """The most frequent words of 4 letters or more in all texts."""
    words = docs.select(F.explode(F.split(F.lower(text_col), r"[^\p{L}]+")).alias("word")).where(F.length("word") >= 4)
    return [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect()]


def with_features(candidates: DataFrame, words: list[str]) -> DataFrame:
    """``candidates`` with the columns in FEATURES; shares are of the candidate's characters."""
    text, n = F.col("candidate"), F.length("candidate")
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / n
    longest_first = "|".join(sorted(words, key=lambda w: (-len(w), w)))
    rest = F.length(F.regexp_replace(F.lower(text), longest_first, "")) if words else n
    says = lambda pattern: F.col("before").rlike(pattern).cast("double")
    values: dict[str, Column] = {
        "length": n.cast("double"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "digit_changes": share("(?<=[0-9])[^0-9]|(?<=[^0-9])[0-9]"),
        "case_changes": share("(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"),
        "known_words": 1 - rest / n,
        "path": share("/") + says(r"[./\\:]$") + F.col("after").rlike(r"^[./\\]\w").cast("double"),
        "secret_word": says(_SECRET_WORDS),
        "other_word": says(_OTHER_WORDS),
        "assigned": says(r"""[=:]\s*["']?$"""),
    }
    return candidates.withColumns(values)


def scan_secrets(
    docs: DataFrame, findings: DataFrame, words: list[str], least: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Candidates that are credentials with probability ``least`` or more.

    ``findings`` are candidates like those of :func:`find_candidates` with a 0/1 ``label``,
    from earlier reviews; a bounded table. Unless it has both labels, nothing can be learned
    from it, and no candidate is dropped. Returns doc_id, place, length, a masked form, the SHA-256
    of the credential and its probability; the credential itself isn't passed on. Of one with
    fewer than 16 characters, the masked form shows nothing and the SHA-256 is null.
    """
    seen = with_features(findings.where("label in (0, 1)"), words).select(*FEATURES, F.col("label").cast("double"))
    seen = materialize(seen, docs.sparkSession, "findings")
    labels = [r.label for r in seen.select("label").distinct().collect()]
    candidates = with_features(find_candidates(docs, id_col, text_col), words)
    if len(labels) == 2:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=1).fit(vectors.transform(seen))
        scored = forest.transform(vectors.transform(candidates)).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = candidates.withColumn("score", F.lit(1.0))
    long = F.length("candidate") >= _SHOWN_FROM
    return scored.where(F.col("score") >= least).select(
        "doc_id",
        "place",
        F.length("candidate").alias("length"),
        F.concat(F.when(long, F.left("candidate", F.lit(4))).otherwise(""), F.lit("...")).alias("masked"),
        F.when(long, F.sha2(F.col("candidate").cast("binary"), 256)).alias("sha256"),
        "score",
    )
