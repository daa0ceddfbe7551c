"""Personal data and credentials in texts: fixed patterns, and candidates judged by voting labelers.

Everything runs as Spark SQL expressions on whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import saved
from tidewater.session import read_table

#: Patterns whose valid matches are always personal data. Starting only where a run starts, or
#: right after a match, finds the same matches and never reads a long run twice.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",  # a shorter run of digits has no part that is long enough
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Common given names in English, German, French and Spanish.
GIVEN_NAMES = ("Alexander|Alice|Ana|Andrea|Andrew|Anna|Anne|Antonio|Barbara|Carlos|Carmen|Catherine|Charles|Claire|Daniel|David|"
               "Elizabeth|Emily|Emma|Eva|Fernando|Francisco|François|George|Hans|Helen|Isabel|Jacques|James|Jean|Jennifer|Jessica|"
               "Jorge|José|John|Joseph|Juan|Julia|Jürgen|Karen|Karl|Klaus|Laura|Linda|Lucía|Luis|Manuel|María|Marie|Mary|Michael|"
               "Michel|Miguel|Monika|Nicolas|Patricia|Paul|Peter|Petra|Philippe|Pierre|Richard|Robert|Sabine|Sarah|Sophie|Stefan|"
               "Stephen|Susan|Thomas|Ursula|William|Wolfgang")
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra"
#: Countries with international bank account numbers.
ACCOUNT_COUNTRIES = "AT|BE|BG|CH|CY|CZ|DE|DK|EE|ES|FI|FR|GB|GR|HR|HU|IE|IS|IT|LI|LT|LU|LV|MC|MT|NL|NO|PL|PT|RO|SE|SI|SK|SM"
_NAME = r"\p{Lu}[\p{L}'-]++"
#: Wider patterns; the labelers decide about their matches.
CANDIDATES = {
    "number": r"(?<![0-9A-Za-z+])\(?[0-9][0-9().\x20/-]{4,}[0-9]",
    "secret": r"(?<![0-9A-Za-z])(?=[A-Za-z]*[0-9])[0-9A-Za-z]{12,}+",
    "account": r"(?=[A-Z]{2}[0-9])(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]){11,30}+(?![0-9A-Za-z])",
    "address": (rf"(?=[0-9\p{{Lu}}])(?<![0-9\p{{L}}])(?:[0-9]{{1,5}}[A-Za-z]?\x20(?:{_NAME}\x20){{1,3}}?"
                r"(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Way|Court|Square)"
                rf"|[0-9]{{1,5}},?\x20(?:rue|avenue|boulevard|place)\x20(?:d[eu]s?\x20|de\x20la\x20)?{_NAME}"
                r"|\p{Lu}\p{Ll}{2,20}(?:straße|strasse|weg|platz|allee|gasse)\x20[0-9]{1,5}[a-z]?"
                rf"|(?:Calle|Avenida|Plaza)\x20(?:de\x20(?:la\x20)?)?{_NAME},?\x20[0-9]{{1,5}})(?![0-9\p{{L}}])"),
    "person": rf"(?=[A-Z])(?<!\p{{L}})(?:(?:{TITLES})\.?|{GIVEN_NAMES})\x20{_NAME}(?:\x20{_NAME})?",
}


def _passes_mod97(match: Column) -> Column:
    """Whether the check digits of an international bank account number are right."""
    code = F.replace(match["value"], F.lit(" "), F.lit(""))

    def add(total: Column, i: Column) -> Column:  # the first four characters count last; A is 10, B is 11
        sign = F.ascii(F.substring(code, (i + 3) % F.length(code) + 1, F.lit(1)))
        return F.when(sign < 65, total * 10 + sign - 48).otherwise(total * 100 + sign - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(code)), F.lit(0), add) == 1


#: A labeler votes on the candidate (value) or on up to 24 characters before it (before), by a pattern or a function.
LABELERS = {
    "number": {
        "shape": ("value", r"^\(?0?[0-9]{2,4}\)?[\x20./-][0-9]{3,4}[\x20./-]?[0-9]{3,4}$"),
        "names": ("before", r"(?i)\b(?:tel|telephone|phone|mobile|cell|fax|whatsapp|telefon|téléphone|teléfono)\b"),
        "context": ("before", r"(?i)(?:\b(?:call|dial|text|at|contact)\W*|:\s*)$"),
    },
    "secret": {
        "shape": ("value", r"^(?:AKIA[0-9A-Z]{16}|[0-9a-f]{16,}|gh[a-z][0-9A-Za-z]{30,})$"),
        "names": ("before", r"(?i)(?:password|passwd|pwd|token|secret|api.?key|access.?key|bearer)"),
        "context": ("before", r"[=:]\s*[\"']?$"),
    },
    "account": {
        "shape": _passes_mod97,
        "names": ("value", f"^(?:{ACCOUNT_COUNTRIES})"),
        "context": ("before", r"(?i)\b(?:iban|account|bank|konto|compte|cuenta)\b"),
    },
    "address": {
        "shape": ("value", r"(?<![0-9])[1-9][0-9]{0,3}(?![0-9])"),
        "names": ("value", r"(?i)street|road|avenue|lane|drive|boulevard|rue|stra(?:ß|ss)e|weg|platz|allee|gasse|calle|avenida|plaza"),
        "context": ("before", r"(?i)(?:\b(?:at|address|lives?|adresse|wohnt|habite|dirección|vive)\b\W*(?:in|at|au|en)?\W*|:\s*)$"),
    },
    "person": {
        "shape": ("value", r"^\p{Lu}\p{Ll}+\.?(?:\x20\p{Lu}\p{Ll}+){1,2}$"),
        "names": ("value", f"^(?:{TITLES}|{GIVEN_NAMES})"),  # how candidates are found, so all have this vote
        "context": ("before", r"(?i)\b(?:name|dear|contact|signed|regards|by|called)\b\W*(?:is\W+)?$"),
    },
}
#: Matches whose places are added up in one list.
BLOCK = 1024
_MATCH = "struct<start: int, end: int, value: string, before: string>"


def _evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, without evaluating the value again wherever it is used."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their places in code points, each with up to 24 characters before it.

    Splitting at the matches gives the texts between them, whose lengths add up to the places. They are added up in blocks,
    because appending to a list copies it: with one list, a text with very many matches would take quadratic time.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.zip_with(F.split(text, pattern), found, lambda between, value: F.struct(
        between.alias("between"), value.alias("value"), (F.char_length(between) + F.char_length(value)).alias("length"))),
        lambda pair: pair["value"].isNotNull())

    def step(done: Column, pair: Column) -> Column:
        end = done["at"] + pair["length"]
        match = F.struct((end - F.char_length(pair["value"])).alias("start"), end.alias("end"), pair["value"].alias("value"),
                         F.substring(pair["between"], -24, 24).alias("before"))
        return F.struct(end.alias("at"), F.array_append(done["found"], match).alias("found"))

    def placed(pairs: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK)), lambda first: F.slice(pairs, first, BLOCK))

        def begin(done: Column, block: Column) -> Column:
            length = F.aggregate(block, F.lit(0), lambda total, pair: total + pair["length"])
            return F.struct((done["at"] + length).alias("at"), F.array_append(
                done["blocks"], F.struct(done["at"].alias("at"), block.alias("pairs"))).alias("blocks"))

        pair = "struct<between: string, value: string, length: int>"
        empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<struct<at: int, pairs: array<{pair}>>>").alias("blocks"))
        return F.flatten(F.transform(F.aggregate(blocks, empty, begin, lambda done: done["blocks"]), lambda block: F.aggregate(
            block["pairs"], F.struct(block["at"].alias("at"), none.alias("found")), step, lambda done: done["found"])))

    none = F.array().cast(f"array<{_MATCH}>")
    return _evaluated_once(pairs, lambda pairs: F.when(F.size(pairs) > 0, placed(pairs)).otherwise(none))


def _passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, 2 * digit - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, match: Column) -> Column:
    value = match["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & _passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _is_of(kind: str, span: Column) -> Column:
    return span["kind"] == kind


def _only(test: Callable[[str, Column], Column], kind: str) -> Callable[[Column], Column]:
    return lambda item: test(kind, item)


def _spans(kind: str, matches: Column) -> Column:
    return F.transform(matches, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def with_matches(documents: DataFrame) -> DataFrame:
    """Add ``_base``, the spans of the fixed patterns, and ``_open``, the candidates with their votes and features."""
    text = F.coalesce("text", F.lit(""))
    sign = {"email": text.contains("@"), "phone": text.contains("+"), "person": F.lit(True)}
    frame = documents.withColumn("_digits", text.rlike("[0-9]"))
    none = F.array().cast(f"array<{_MATCH}>")
    # most texts have no match of a kind; looking for one first spares copies of the text
    frame = frame.withColumns({f"_{kind}": F.when(sign.get(kind, F.col("_digits")) & text.rlike(pattern), _matches(text, pattern)).otherwise(none)
                               for kind, pattern in (PATTERNS | CANDIDATES).items()})
    base = F.concat(*(_spans(kind, F.filter(f"_{kind}", _only(_is_valid, kind))) for kind in PATTERNS))
    frame = frame.withColumn("_base", base)

    def described(kind: str):
        def describe(match: Column) -> Column:
            votes = F.concat(*(F.when(labeler(match) if callable(labeler) else match[labeler[0]].rlike(labeler[1]), "1").otherwise("0")
                               for labeler in LABELERS[kind].values()))
            length = F.length(match["value"])
            digits = F.length(F.regexp_replace(match["value"], "[^0-9]", ""))
            features = F.array(F.concat(F.lit("votes "), votes), F.concat(F.lit("length "), F.least(F.floor(length / 4), F.lit(12)).cast("string")),
                               F.concat(F.lit("digits "), F.floor(digits * 5 / length).cast("string")))
            return F.struct(F.lit(kind).alias("kind"), match["start"].alias("start"), match["end"].alias("end"),
                            votes.alias("votes"), features.alias("features"))
        return describe

    def is_new(match: Column) -> Column:
        return ~F.exists("_base", lambda span: (span["start"] < match["end"]) & (match["start"] < span["end"]))

    frame = frame.withColumn("_open", F.concat(*(F.transform(F.filter(f"_{kind}", is_new), described(kind)) for kind in CANDIDATES)))
    return frame.drop("_digits", *(f"_{kind}" for kind in PATTERNS | CANDIDATES))


def reliabilities(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability that a candidate is personal data, for each pattern of votes such as "101".

    Expectation-maximisation without any true label: from a first guess, the share of
    votes, estimate how often each labeler is right about either class, then judge the candidates
    by that, and repeat. ``counts`` has the number of candidates per pattern.
    """
    belief = {votes: (votes.count("1") + 0.5) / (len(votes) + 1) for votes in counts}
    total = sum(counts.values())
    for _ in range(rounds):
        weight = [sum(n * (belief[v] if c else 1 - belief[v]) for v, n in counts.items()) for c in (0, 1)]
        yes = [[(1 + sum(n * (belief[v] if c else 1 - belief[v]) for v, n in counts.items() if v[i] == "1")) / (weight[c] + 2)
                for i in range(len(next(iter(counts))))] for c in (0, 1)]
        for votes in counts:
            likely = [(weight[c] + 1) / (total + 2) * math.prod(p if v == "1" else 1 - p for v, p in zip(votes, yes[c])) for c in (0, 1)]
            belief[votes] = likely[1] / (likely[0] + likely[1])
    return belief


def learn(found: DataFrame) -> dict[str, float]:
    """Weights of the span classifier, per kind and feature, from the ``_open`` candidates of all documents.

    A naive Bayes classifier learned from the beliefs that the votes give. Only counts per kind, pattern of votes
    and feature reach the driver; their number does not depend on the corpus.
    """
    rows = (found.select(F.explode("_open").alias("c")).select("c.kind", "c.votes", F.explode("c.features").alias("feature"))
            .groupBy("kind", "votes", "feature").count().collect())
    weights: dict[str, float] = {}
    for kind in CANDIDATES:
        own = [row for row in rows if row["kind"] == kind]
        counts = {row["votes"]: row["count"] for row in own if row["feature"].startswith("votes ")}
        if not counts:
            continue
        belief = reliabilities(counts)
        total = [sum(n * (b if c else 1 - b) for n, b in ((counts[v], belief[v]) for v in counts)) for c in (0, 1)]
        weights[kind] = math.log((total[1] + 1) / (total[0] + 1))
        for feature in {row["feature"] for row in own}:
            seen = [sum(r["count"] * (belief[r["votes"]] if c else 1 - belief[r["votes"]]) for r in own if r["feature"] == feature)
                    for c in (0, 1)]
            weights[f"{kind} {feature}"] = math.log((seen[1] + 0.5) / (total[1] + 1)) - math.log((seen[0] + 0.5) / (total[0] + 1))
    return weights


def all_spans(weights: dict[str, float]) -> Column:
    """The ``_base`` spans and those ``_open`` candidates that the classifier takes for personal data."""
    if not weights:
        return F.col("_base")
    known = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))

    def is_personal(candidate: Column) -> Column:
        keys = F.transform(candidate["features"], lambda feature: F.concat_ws(" ", candidate["kind"], feature))
        return F.aggregate(keys, F.coalesce(known[candidate["kind"]], F.lit(0.0)),
                           lambda total, key: total + F.coalesce(known[key], F.lit(0.0))) > 0

    added = F.transform(F.filter("_open", is_personal), lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return F.concat("_base", added)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in whole texts, as (doc_id, base, spans), one row per document.

    ``documents`` has doc_id and text; other columns are ignored. A span is (kind, start,
    end) in code points, ``end`` exclusive. ``base`` holds the valid matches of the fixed patterns
    by kind and place, ``spans`` those and what the labelers and the classifier add. Null and empty texts have
    none; repeated rows give repeated results; an empty table gives no rows.
    """
    found = saved(with_matches(documents.select("doc_id", "text")).drop("text"), "personal-data")
    return found.select("doc_id", F.col("_base").alias("base"), all_spans(learn(found)).alias("spans"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data in ``text`` replaced by its kind, like <email>.

    Overlapping spans are replaced as one, by the kind of the first. Keeps all columns and rows; texts without personal data, null ones included, stay as they are.
    """
    weights = learn(saved(with_matches(documents.select("text")).select("_open").where(F.size("_open") > 0), "candidates"))

    def replace(done: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        more = F.struct(span["end"].alias("at"), F.concat(done["text"], between, F.lit("<"), span["kind"], F.lit(">")).alias("text"))
        covered = F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text"))
        return F.when(span["start"] >= done["at"], more).otherwise(covered)

    by_place = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    masked = F.aggregate(by_place, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), replace,
                         lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return (with_matches(documents).withColumn("_spans", all_spans(weights))
            .withColumn("text", F.when(F.size("_spans") > 0, masked).otherwise(F.col("text"))).select(*documents.columns))


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, table_dir: str) -> DataFrame:
    """Personal data in every document: numbers per kind, a checksum of the pattern matches, and all spans."""
    found = find_personal_data(read_table(spark, table_dir, "documents"))
    numbers = [F.size(F.filter("base", _only(_is_of, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *numbers, F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
