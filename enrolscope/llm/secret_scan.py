"""Secret scanning: candidate strings, then a random forest that removes false positives.

Candidates are long runs of key characters with a digit, and whatever is assigned to a name
like ``password``.  The forest judges each by its length, its changes between kinds of
characters, how much of it is dictionary words, the path or address it stands in and the
words next to it.  It is trained from labelled findings; where no reviewed ones exist, from
examples that ``planted_findings`` makes up, which are labelled by how they were made.
Everything runs in Spark SQL functions and MLlib.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolscope.llm.common import free_name
from enrolscope.session import TableSpool

_KEY = r"[A-Za-z0-9+/_\-]"
#: A run of at least 16 key characters that starts at a boundary and holds a digit.
KEY_RUN = rf"(?<!{_KEY})(?=[A-Za-z+/_\-]*+[0-9]){_KEY}{{16,}}+={{0,2}}"
#: A name that holds a credential, with the sign that assigns to it.
NAMED = r"(?i:passw(?:or)?d|pwd|secret|token|api[_\-]?key|auth|credential)s?[\"']?\s{0,3}[:=]"
#: Any value assigned to such a name, without quotes and closing punctuation.  Most places fail
#: the first two looks back, which are short.
ASSIGNED_VALUE = rf"(?<=[:=\s\"'])(?<=[:=]\s{{0,3}}[\"']?)(?<={NAMED}\s{{0,3}}[\"']?)[^\s\"'<>,;]{{3,}}[^\s\"'<>,;.)\]}}]"
CANDIDATE = rf"{ASSIGNED_VALUE}|{KEY_RUN}"

#: Words that names, paths, examples and placeholders are made of.
DICTIONARY = """account address admin album apple article autumn basic bear bearer bird black blue build cache changed city client
cloud coffee config content daily data default document dragon empty enabled error example expired false file final flower forest
garden green group guest home house hunter image index invalid item letter light list local mail main market missing model monkey
morning mountain music name needed none null number office only optional orange order page paper part path people phone picture
place planet please purple reader release report required river sample school season section server service silver source
spring star station stone storage string summer system table test text tiger title travel tree true update upload user valid value
version village water weather window winter wrong yellow your""".split()

#: Names for numbers that tell contents or things apart and are no secret.
HARMLESS_NAMES = "checksum commit digest hash md5 sha1 sha256 revision uuid id order number card phone isbn".split()

FEATURES = ["length", "transitions", "digits", "upper", "symbols", "dictionary", "in_path", "in_address", "named", "harmless_name", "quoted"]


@dataclass(frozen=True)
class SecretRules:
    """``max_per_label`` findings of each label train the forest at most, chosen by hash.

    ``planted`` is the number of made-up findings to train from where none are given.
    """

    context: int = 40
    trees: int = 40
    depth: int = 10
    seed: int = 7
    max_per_label: int = 5000
    planted: int = 6000
    threshold: float = 0.5
    replacement: str = "[secret removed]"


def may_hold_secrets(text: Column) -> Column:
    """A quick test that holds for every text with a candidate.

    It looks for the sign that assigns first, which is rarer than the letters of a name.
    """
    return text.rlike(KEY_RUN) | text.rlike(f"[:=](?<={NAMED})")


def find_candidates(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """``doc_id, candidate, before, after``: every candidate with the text around it."""
    has_any = docs.where(may_hold_secrets(F.col("text"))).select("doc_id", "text")
    # Cutting at the candidates gives the text between them, in order.
    found = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    rows = has_any.select("doc_id", found.alias("found"), F.split("text", CANDIDATE).alias("between")).select(
        "doc_id", "between", F.posexplode("found").alias("place", "candidate"))
    return rows.select("doc_id", "candidate", F.right(F.get("between", F.col("place")), F.lit(rules.context)).alias("before"),
                       F.left(F.get("between", F.col("place") + 1), F.lit(rules.context)).alias("after"))


def planted_findings(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Made-up ``candidate, before, after, label``, half of them secrets.

    Secrets are random keys, issued credentials and passwords from words, digits and signs.
    The others are what scans take for secrets: card and order numbers, UUIDs, paths,
    addresses, checksums, and plain words after a name like ``password``.
    """
    draw = lambda salt, n: F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(salt)), F.lit(n)).cast("int")
    pick = lambda salt, options: F.element_at(F.array(*[F.lit(o) for o in options]), draw(salt, len(options)) + 1)

    def text(salt: int, alphabet: str, least: int, most: int) -> Column:
        sign = lambda i: F.substr(F.lit(alphabet), F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(salt), i), F.lit(len(alphabet))).cast("int") + 1, F.lit(1))
        return F.array_join(F.transform(F.sequence(F.lit(1), draw(-salt, most - least + 1) + least), sign), "")

    digits, hexadecimal, lower = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
    letters, signs = lower + lower.upper(), "!@#$%&*?+-_"
    word = lambda salt: pick(salt, DICTIONARY)
    spoken = F.array_join(F.array(*[F.concat(text(40 + i, "bcdfglmnprstv", 1, 1), text(50 + i, "aeiou", 1, 2)) for i in range(3)]), "")
    names = ["password", "passwd", "pwd", "secret", "token", "TOKEN", "api_key", "apikey", "auth", "credentials"]
    assigned = F.concat(pick(1, names), pick(2, [' = "', "='", ": ", "=", '": "', " = "]))
    prose = F.concat(word(3), F.lit(" "), word(4), pick(5, [" ", ". ", ": ", ' "', ", "]))
    harmless_name = F.concat(pick(6, HARMLESS_NAMES), pick(7, [" ", ": ", "=", " = "]))
    hashed = F.when(draw(8, 2) == 0, text(9, hexadecimal, 32, 64)).otherwise(F.upper(text(9, hexadecimal, 32, 64)))
    password = F.concat(F.when(draw(10, 2) == 0, F.initcap(word(11))).otherwise(word(11)), text(12, digits, 1, 4), text(13, signs, 0, 2))
    issued = F.concat(pick(14, ["AKIA", "ghp_", "sk_live_", "xoxb-"]), text(15, letters + digits, 20, 36))
    uuid = F.concat_ws("-", *[text(20 + i, hexadecimal, n, n) for i, n in enumerate((8, 4, 4, 4, 12))])
    path = F.concat(word(25), pick(26, ["/", "-", "_"]), word(27), pick(28, ["/", "-", "_"]), word(29), text(30, digits, 1, 4))
    address = F.concat(F.lit("https://"), word(31), F.lit(".org/"), word(32), text(33, digits, 0, 4))
    any_place = F.when(draw(34, 3) == 0, harmless_name).otherwise(prose)
    kinds = [  # what it is, what stands before it, its label
        (hashed, assigned, 1), (text(16, letters + digits + "+/", 20, 48), assigned, 1), (password, assigned, 1),
        (text(17, letters + digits + signs, 8, 20), assigned, 1), (issued, F.when(draw(18, 2) == 0, assigned).otherwise(prose), 1),
        (text(35, digits, 12, 24), any_place, 0), (uuid, any_place, 0), (path, F.when(draw(36, 4) == 0, assigned).otherwise(any_place), 0),
        (F.when(draw(37, 2) == 0, word(38)).otherwise(spoken), assigned, 0), (F.when(draw(39, 2) == 0, hashed).otherwise(address),
                                                                           F.when(draw(39, 2) == 0, harmless_name).otherwise(assigned), 0)]
    made = F.element_at(F.array(*[F.struct(c.alias("candidate"), b.alias("before"), F.lit(label).alias("label")) for c, b, label in kinds]),
                        (F.col("id") % len(kinds) + 1).cast("int"))
    after = F.concat(F.when(made["before"].rlike("\"$"), '"').when(made["before"].rlike("'$"), "'").otherwise(""), pick(60, [" ", "\n", ". ", ", "]), word(61))
    return spark.range(count).select(made["candidate"].alias("candidate"), F.concat(word(62), F.lit(" "), made["before"]).alias("before"),
                                     after.alias("after"), made["label"].alias("label"))


def candidate_features(candidates: DataFrame) -> DataFrame:
    """``candidates`` with the numbers that the forest judges by."""
    c, before, after = F.col("candidate"), F.col("before"), F.col("after")
    size = F.char_length(c).cast("double")
    without = lambda pattern: F.char_length(F.regexp_replace(c, pattern, ""))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    number = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    return candidates.withColumns({
        "length": size,
        "transitions": F.char_length(kinds) / size,
        "digits": 1 - without("[0-9]") / size,
        "upper": 1 - without("[A-Z]") / size,
        "symbols": without(r"[\p{L}0-9]") / size,
        "dictionary": 1 - without("(?i)" + "|".join(DICTIONARY)) / size,
        "in_path": number(before.rlike(r"[/.\\]$") | c.contains("/")),
        "in_address": number(before.rlike(r"@$|://\S*$") | after.rlike(r"^[@.][A-Za-z]") | c.contains("://")),
        "named": number(before.rlike(NAMED + r"\s*[\"']?$")),
        "harmless_name": number(before.rlike(rf"(?i)\b(?:{'|'.join(HARMLESS_NAMES)})[\"']?\s*[:=]?\s*[\"']?$")),
        "quoted": number(before.rlike("[\"']$")),
    })


def train_secret_filter(findings: DataFrame, rules: SecretRules = SecretRules()) -> PipelineModel:
    """A forest from ``candidate, before, after, label``; it is an error unless both labels occur."""
    columns = findings.select("candidate", "before", "after", F.col("label").cast("double").alias("label"))
    order = F.xxhash64("candidate", "before")
    parts = [columns.where(F.col("label") == kind).orderBy(order, "candidate", "before", "after").limit(rules.max_per_label)
             for kind in (0, 1)]
    sample = TableSpool(findings.sparkSession, "secret-labels").save(
        candidate_features(parts[0].unionByName(parts[1])).select("label", *FEATURES))
    if sample.select("label").distinct().count() < 2:
        raise ValueError("the findings need secrets (label 1) as well as harmless strings (label 0)")
    forest = RandomForestClassifier(numTrees=rules.trees, maxDepth=rules.depth, seed=rules.seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(sample)


def scan_secrets(docs: DataFrame, findings: DataFrame | None = None, rules: SecretRules = SecretRules()) -> DataFrame:
    """``doc_id, secret, probability`` for every candidate that the forest takes for a secret.

    ``findings`` are labelled examples with ``candidate, before, after, label``; without
    them, planted ones are used.  A secret that occurs several times gives a row each time,
    as do repeated documents.  Null and empty texts have none.
    """
    candidates = TableSpool(docs.sparkSession, "secrets").save(find_candidates(docs, rules))
    model = train_secret_filter(planted_findings(docs.sparkSession, rules.planted, rules.seed) if findings is None else findings, rules)
    judged = model.transform(candidate_features(candidates))
    return judged.select("doc_id", F.col("candidate").alias("secret"), vector_to_array("probability")[1].alias("probability")).where(
        F.col("probability") >= rules.threshold)


def remove_secrets(docs: DataFrame, findings: DataFrame | None = None, rules: SecretRules = SecretRules()) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; no document is dropped.

    Only documents that hold a candidate are joined with the findings.  One without a
    ``doc_id`` is known by the hash of its text.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256))
    found_in, secrets = free_name(docs, "_found_in"), free_name(docs, "_secrets")
    found = scan_secrets(docs.select(key.alias("doc_id"), "text"), findings, rules).groupBy(F.col("doc_id").alias(found_in)).agg(
        F.sort_array(F.collect_set("secret"), asc=False).alias(secrets))
    suspect = F.coalesce(may_hold_secrets(F.col("text")), F.lit(False))
    cleaned = F.aggregate(F.coalesce(secrets, F.array().cast("array<string>")), F.col("text"),
                          lambda text, secret: F.replace(text, secret, F.lit(rules.replacement)))
    columns = [cleaned.alias(c) if c == "text" else F.col(c) for c in docs.columns]
    joined = docs.where(suspect).join(found, key == F.col(found_in), "left").select(*columns)
    return docs.where(~suspect).unionByName(joined)
