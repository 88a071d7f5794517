"""Find personal data in documents.

E-mail and IP addresses, card numbers and phone numbers follow fixed patterns
and checks.  Beyond them lie strings that may be private: long numbers that
fail the card check, long mixed strings such as access tokens, and what a
gazetteer proposes, people's names and street addresses.  Nobody has labelled
those, so three labelers vote on each: its form, a list of known beginnings,
names and street words, and the words before it.  For each kind of span,
expectation-maximisation finds how reliable each labeler is, from how often
they agree; the resulting probabilities train a naive Bayes classifier, which
sees the span and the word before it but not the votes, and decides.

All of it is DataFrame operations; the driver sees only counts per pattern of
votes and per feature value, both of fixed size.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.running import running_totals
from tarmac.llm.tables import saved

# Leftmost matches.  A pattern may begin where a run begins or where the last
# match ended (\G), so no run of characters is scanned twice.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?:\G|(?<![0-9]))[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
TOKEN = r"(?<![A-Za-z0-9])[A-Za-z0-9]{20,}+"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
DOUBTFUL = ["number", "token", "name", "address"]
KINDS = ["email", "ip", "card", "phone", *DOUBTFUL]

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = """
Alejandro Alice Amanda Amy Andrea Andreas Andrew Angela Anna Anne Antoine Antonio Barbara Benjamin Brian Camille Carlos Carmen
Caroline Catherine Charlotte Christian Christine Christopher Claire Claudia Daniel David Deborah Diego Dorothy Elena Elizabeth
Emily Emma Enrique Eric Fernando Florian Francisco Frank François Gabriel George Hannah Hans Heather Heinrich Helen Isabel Jacques
James Janet Javier Jean Jennifer Jessica Johannes John Jonathan Jorge José Joseph Joshua Juan Julia Julie Jürgen Karen Karl Katharina
Kevin Klaus Laura Linda Lisa Louis Lucía Luis Manuel Margaret Maria María Marie Martin Matthew Matthias Michael Michelle Miguel Monika
Nancy Nathalie Nicolas Nicole Olivia Pablo Patricia Paul Pedro Peter Philippe Pierre Rachel Rebecca Richard Robert Samuel Sandra Sarah
Sofía Sophie Stefan Stephen Susan Thomas Timothy Ursula Wolfgang
""".split()
# Given names that are also common words.
WORD_NAMES = "Charity Faith Grace Grant Hope Ivy Joy Mark May Rose Will".split()
# Words that end, begin or close the name of a street.
STREET_WORDS = "Avenue Boulevard Court Drive Highway Lane Road Square Street Terrace".split()
SHORT_STREET_WORDS = "Ave Blvd Ct Dr Hwy Ln Rd Sq St".split()
STREET_BEGINNINGS = "avenue boulevard calle impasse place plaza rue".split()
STREET_ENDINGS = "allee gasse platz strasse straße weg".split()

CAPITAL = r"\p{Lu}\p{Ll}++"
NAME = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(GIVEN_NAMES + WORD_NAMES)})(?: [A-Z]\.)?+(?: {CAPITAL}(?:-{CAPITAL})?+)?+(?![\p{{L}}\p{{N}}])"
ADDRESS = (rf"(?<![\p{{L}}\p{{N}}])(?:[0-9]{{1,5}}+ (?:{CAPITAL} ){{1,3}}(?:{'|'.join(STREET_WORDS + SHORT_STREET_WORDS)})"
           rf"|[0-9]{{1,5}}+,? (?:{'|'.join(STREET_BEGINNINGS)}) (?:\p{{Ll}}{{1,3}}+ )*+{CAPITAL}"
           rf"|(?i:{'|'.join(STREET_BEGINNINGS)}) (?:\p{{Ll}}{{1,3}}+ )*+{CAPITAL},? [0-9]{{1,5}}+"
           rf"|\p{{Lu}}\p{{Ll}}{{1,30}}(?:{'|'.join(STREET_ENDINGS)}) [0-9]{{1,5}}+)(?![\p{{L}}\p{{N}}])")

CARD_BEGINNINGS = r"^(?:4|5[1-5]|2[2-7]|3[47]|35|6011|65)"
KEY_NAMES = r"(?i)(?:token|secret|password|passwd|key|auth|bearer)\W*$"
PRIVATE_BEFORE = r"(?i)(?:card|visa|account|iban|ssn|passport|token|secret|password|login|key)\W"
PUBLIC_BEFORE = r"(?i)(?:isbn|doi|page|chapter|commit|sha|md5|checksum|version)\W"
PERSON_BEFORE = r"(?i)\b(?:contact|dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|name is|señor|señora|signed|sincerely)\W*$"
NO_PERSON_BEFORE = r"(?i)\b(?:cape|hotel|lake|port|saint|san|santa|st)\W*$"
HOME_BEFORE = r"(?i)\b(?:address|address is|adresse|domicile|dirección|live at|lives at|living at|located at|mail to|ship to|wohnt)\W*$"
NO_HOME_BEFORE = r"(?i)\b(?:bus|exit|highway|line|route|stop)\W*$"
LABELERS = ["form", "listed", "context"]
BUCKETS = 1024


def _with_matches(text: DataFrame, patterns: dict[str, tuple[str, Column]]) -> DataFrame:
    """``text`` with a column for each pattern: its matches, as ``begin``,
    ``stop``, ``value`` and up to 24 characters ``before``.

    Texts are cut at the matches, and places follow from the lengths of the
    parts, so the work grows with the text and not with matches times text.
    """
    none = F.array().cast("array<string>")
    for name, (pattern, possible) in patterns.items():
        values, gaps = f"values {name}", f"gaps {name}"
        text = text.withColumn(values, F.when(possible, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(none))
        text = text.withColumn(gaps, F.when(F.size(values) > 0, F.slice(F.split("text", pattern, -1), F.lit(1), F.size(values))).otherwise(none))
        text = text.withColumn(f"sizes {name}", F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value)))
        text = text.withColumn(f"stops {name}", running_totals(f"sizes {name}"))
        # What stands before a match: its gap, and the gap and match before that.
        earlier = F.concat(F.array(F.lit("")), F.zip_with(gaps, values, lambda gap, value: F.right(F.concat(gap, value), F.lit(24))))
        before = F.zip_with(gaps, F.slice(earlier, F.lit(1), F.size(values)), lambda gap, last: F.right(F.concat(last, F.right(gap, F.lit(24))), F.lit(24)))
        found = F.zip_with(F.zip_with(values, before, lambda value, left: F.struct(value.alias("value"), left.alias("before"))), f"stops {name}",
                           lambda x, stop: F.struct((stop - F.length(x["value"])).alias("begin"), stop.alias("stop"),
                                                    x["value"].alias("value"), x["before"].alias("before")))
        text = text.withColumn(name, found).drop(values, gaps, f"sizes {name}", f"stops {name}")
    return text


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """16 to 19 digits with a right check digit."""
    digits = F.reverse(_digits(value))
    each = F.transform(F.split(digits, ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    total = F.aggregate(F.filter(each, lambda d: d.isNotNull()), F.lit(0), lambda a, d: a + d)
    return F.length(digits).between(16, 19) & (total % 10 == 0)


def _spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the certain spans, and the doubtful ones with the
    text before them."""
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.monotonically_increasing_id())
    numeric = F.col("text").rlike("[0-9]")
    found = _with_matches(text, {"email": (EMAIL, F.contains("text", F.lit("@"))), "ip": (IP, numeric), "digits": (CARD, numeric),
                                 "phone": (PHONE, numeric), "token": (TOKEN, numeric),
                                 "name": (NAME, F.lit(True)), "address": (ADDRESS, numeric)})

    def sure(name: str, kind: str, test) -> Column:
        return F.transform(F.filter(name, lambda x: test(x["value"])), lambda x: F.struct(F.lit(kind).alias("kind"), x["begin"].alias("begin"), x["stop"].alias("stop")))

    def doubtful(name: str, kind: str, test) -> Column:
        return F.transform(F.filter(name, lambda x: test(x["value"])), lambda x: F.struct(
            F.lit(kind).alias("kind"), x["begin"].alias("begin"), x["stop"].alias("stop"), x["value"].alias("value"), x["before"].alias("before")))

    return found.select(
        "row", "doc_id",
        F.concat(sure("email", "email", lambda v: F.lit(True)), sure("ip", "ip", lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
                 sure("digits", "card", _is_card), sure("phone", "phone", lambda v: F.length(_digits(v)).between(8, 15))).alias("sure"),
        F.concat(doubtful("digits", "number", lambda v: (F.length(_digits(v)) >= 9) & ~_is_card(v)),
                 doubtful("token", "token", lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]")),
                 doubtful("name", "name", lambda v: F.lit(True)), doubtful("address", "address", lambda v: F.lit(True))).alias("doubtful"))


def _votes(spans: DataFrame) -> DataFrame:
    """One vote per labeler: 1 private, 0 not, NULL no opinion."""
    value, before, size = F.col("value"), F.col("before"), F.length(_digits(F.col("value")))
    secret = F.when(before.rlike(PRIVATE_BEFORE), 1).when(before.rlike(PUBLIC_BEFORE), 0)
    votes = {
        "number": (F.when(size.between(13, 19), 1).when(size > 19, 0), value.rlike(CARD_BEGINNINGS).cast("int"), secret),
        "token": (F.when(F.length(value) >= 32, 1), before.rlike(KEY_NAMES).cast("int"), secret),
        # A family name makes a person; a name that is also a word says nothing.
        "name": (F.contains(value, F.lit(" ")).cast("int"), F.when(~F.substring_index(value, " ", 1).isin(WORD_NAMES), 1),
                 F.when(before.rlike(PERSON_BEFORE), 1).when(before.rlike(NO_PERSON_BEFORE), 0)),
        # Short street words have other meanings; round numbers often count something.
        "address": (F.when(value.rlike("(?:^|[^0-9])[0-9]*000?(?:[^0-9]|$)"), 0).otherwise(1), F.when(~F.substring_index(value, " ", -1).isin(SHORT_STREET_WORDS), 1),
                    F.when(before.rlike(HOME_BEFORE), 1).when(before.rlike(NO_HOME_BEFORE), 0)),
    }
    return spans.withColumns({name: F.coalesce(*[F.when(F.col("kind") == kind, own[k]) for kind, own in votes.items()])
                              for k, name in enumerate(LABELERS)})


def reliabilities(counts: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """The probability that a span is private for each pattern of votes.

    Expectation-maximisation over how often each pattern occurs: a labeler's
    rates of voting 1 on private and on other spans, and the share of private
    spans.  It starts from labelers that are right four times in five.
    """
    rate = [[0.2, 0.8] for _ in LABELERS]
    share, chance = 0.5, {}
    for _ in range(rounds):
        for votes in counts:
            odds = [1 - share, share]
            for vote, own in zip(votes, rate):
                if vote is not None:
                    odds = [odds[c] * (own[c] if vote else 1 - own[c]) for c in (0, 1)]
            chance[votes] = odds[1] / (odds[0] + odds[1])
        weight = {votes: (n * (1 - chance[votes]), n * chance[votes]) for votes, n in counts.items()}
        share = (1 + sum(w[1] for w in weight.values())) / (2 + sum(counts.values()))
        for k, own in enumerate(rate):
            for c in (0, 1):
                yes, all_votes = (sum(w[c] for votes, w in weight.items() if votes[k] in wanted) for wanted in ((1,), (0, 1)))
                own[c] = (4 * (0.2, 0.8)[c] + yes) / (4 + all_votes)
    return chance


def _classified(spans: DataFrame) -> DataFrame:
    """The doubtful spans that the trained classifier takes for private."""
    voted = _votes(spans)
    counts: dict[str, dict[tuple, int]] = {kind: {} for kind in DOUBTFUL}
    for kind, *votes, n in voted.groupBy("kind", *LABELERS).count().collect():
        counts[kind][tuple(votes)] = n
    chance = {kind: reliabilities(own) for kind, own in counts.items()}
    pattern = F.concat_ws("", "kind", *[F.coalesce(F.col(name).cast("string"), F.lit("-")) for name in LABELERS])
    table = F.create_map(*[F.lit(x) for kind in DOUBTFUL for votes in product((None, 0, 1), repeat=len(LABELERS))
                           for x in (kind + "".join("-" if v is None else str(v) for v in votes), chance[kind].get(votes, 0.5))])
    form = F.substring(F.regexp_replace(F.regexp_replace("value", "[0-9]+", "9"), r"\p{L}+", "a"), 1, 6)
    last = F.regexp_extract(F.lower("before"), r"(\p{L}+)\P{L}*$", 1)
    first = F.when(F.col("kind") == "name", F.substring_index("value", " ", 1)).otherwise("")
    seen = {"form": form, "size": F.least(F.length("value"), F.lit(64)), "first": first, "before": F.pmod(F.xxhash64(last), F.lit(BUCKETS))}
    features = F.array(*[F.concat_ws(" ", F.lit(name), "kind", value.cast("string")) for name, value in seen.items()])
    known = saved(voted.select("row", "kind", "begin", "stop", table[pattern].alias("chance"), F.explode(features).alias("feature")), "span-features")
    total = known.agg(F.sum("chance").alias("private"), F.sum(1 - F.col("chance")).alias("other")).first()
    prior = (total["private"] or 0) / len(seen) + 1, (total["other"] or 0) / len(seen) + 1
    learned = known.groupBy("feature").agg(F.log((F.sum("chance") + 1) / prior[0] / ((F.sum(1 - F.col("chance")) + 1) / prior[1])).alias("weight"))
    return (known.join(learned, "feature").groupBy("row", "kind", "begin", "stop")
            .agg((F.sum("weight") + math.log(prior[0] / prior[1])).alias("odds")).filter("odds > 0").drop("odds"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document.

    Returns ``doc_id``, ``base`` (e-mail and IP addresses, card and phone
    numbers) and ``spans`` (those, and the numbers, tokens, names and street
    addresses judged private), arrays of ``kind``, ``begin`` and ``stop`` in characters, ordered by kind
    and place.

    NULL and empty texts have no spans.  Every row is judged by itself,
    repeated ids too; the work for a very long text grows with its length.
    Other columns are ignored.
    """
    found = saved(_spans(docs), "spans")
    private = (_classified(found.select("row", F.inline("doubtful"))).groupBy("row")
               .agg(F.collect_list(F.struct("kind", "begin", "stop")).alias("more")))

    def ordered(spans: Column) -> Column:
        keyed = F.transform(spans, lambda x: F.struct(F.array_position(F.lit(KINDS), x["kind"]).alias("k"), x["begin"].alias("begin"), x["stop"].alias("stop"), x["kind"].alias("kind")))
        return F.transform(F.array_sort(keyed), lambda x: F.struct(x["kind"].alias("kind"), x["begin"].alias("begin"), x["stop"].alias("stop")))

    return (found.select("row", "doc_id", "sure").join(private, "row", "left")
            .select("doc_id", ordered(F.col("sure")).alias("base"),
                    ordered(F.when(F.col("more").isNull(), F.col("sure")).otherwise(F.concat("sure", "more"))).alias("spans")))
