"""Replaces personal data by invented values of the same kind.

E-mail addresses, phone, card and network numbers, secrets in hexadecimal
digits, access keys of common services and names after a form of address are
found by one pattern. Other mentions of such a name in the same text, or of a
part of it, are replaced by the same part of its surrogate. Each value
gets a surrogate derived from a secret key: letters become letters and digits
become digits, so that length, punctuation, capitals and script stay. Invented
names keep the gender that any form of address of the same name shows. The same value always
gets the same surrogate, in every document and spelling, so references between
mentions stay intact.

Two values may draw the same surrogate, or one that is somebody's real value.
The distinct values of the whole corpus are checked for both, and all but one
of those involved draw again until none is left; names and mailboxes grow by a
letter now and then, so that short ones find a free form too. The parts of a
name draw on their own. Only these few, and names whose
forms of address show different genders, carry their number of draws and gender
back to the documents; every other surrogate follows from its value.

NULL texts stay NULL. Rows are rewritten one by one, so repeated rows, NULL ids
and extra columns make no difference.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.text import let, read_table
from paylens.sources.workspace import checkpoint_dir

RETRIES_TO_BROADCAST = 100_000
MOST_DRAWS = 40

FEMALE_TITLES = r"Mrs\.?|Ms\.?|Miss|Frau|Mme|Madame|Sra\.?|Señora|Госпожа"
MALE_TITLES = r"Mr\.?|Herr|Monsieur|Sr\.?|Señor|Господин"
OTHER_TITLES = r"Dr\.?|Prof\.?"
TITLES = f"{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES}"
NAME = rf"(?<![\p{{L}}\p{{N}}])(?:{TITLES}) \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?"
EMAIL = r"[\p{L}\p{N}_%+-]++(?:\.[\p{L}\p{N}_%+-]++)*+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
SECRET = r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![\p{L}\p{N}])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)"
CARD = r"(?<![\p{L}\p{N}])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\p{L}\p{N}])"
PHONE = r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\d)"
AMEX = r"(?<![\p{L}\p{N}])3[47]\d{2}(?<cut>[ -]?)\d{6}\k<cut>\d{5}(?![\p{L}\p{N}])"
INTERNATIONAL = r"(?<![\p{L}\p{N}])\+\d(?:[ ./-]?\(?\d\)?){7,14}(?!\d)"
NATIONAL = (
    r"(?<![\p{L}\p{N}])(?<!\d[.,])(?:0\d(?<gap>[ .-]?)\d\d(?:\k<gap>\d\d){3}|\(?0\d{1,4}\)?[ /-](?:\d{5,8}|\d{3,4}[ -]\d{3,4})"
    r"|[2-9]\d{9})(?![\p{L}\p{N}])"
)
KEY = (
    r"(?<![\p{L}\p{N}])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[oprsu]_[0-9A-Za-z]{36,}|github_pat_\w{22,}|glpat-[\w-]{20,}|xox[a-z]-[\w-]{10,}"
    r"|[prs]k[_-](?=[\w-]*\d)[\w-]{20,}|AIza[\w-]{35}|eyJ[\w-]+\.[\w-]+\.[\w-]+)(?![\p{L}\p{N}])"
)
SOCIAL_SECURITY = r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])"
ACCOUNT = r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?=[ \dA-Z]*\d{4})(?: ?[\dA-Z]{4}){2,7}(?: ?[\dA-Z]{1,3})?(?![\p{L}\p{N}])"
LONG_ADDRESS = (
    r"(?<![\p{L}\p{N}:])(?:(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}|(?:[\da-fA-F]{1,4}:){1,6}(?::[\da-fA-F]{1,4}){1,6})(?![\p{L}\p{N}:])"
)
KEY_START = r"^(?:akia|asia|gh[oprsu]_|github_pat_|glpat-|xox[a-z]-|[prs]k[_-](?:live_|test_|proj-)?|aiza|eyj)"
# The first character rules out most places before anything else is tried.
NUMBERS = rf"(?=[\d+(])(?:{'|'.join((ADDRESS, CARD, PHONE, AMEX, SOCIAL_SECURITY, INTERNATIONAL, NATIONAL))})"
PERSONAL = rf"{EMAIL}|(?=[0-9A-Fa-f]){SECRET}|{NUMBERS}|(?=[\dA-Fa-f]){LONG_ADDRESS}|(?=[Aegprsx]){KEY}|(?=\p{{Lu}})(?:{ACCOUNT}|{NAME})"
CAPITALISED = r"(?=\p{Lu})(?<![\p{L}\p{N}])\p{Lu}\p{L}+(?![\p{L}\p{N}])"

# Country codes, so that a number has one form with and without a space after its code, and the zero that replaces them.
DIALLED_FIRST = (
    r"^(?:\+\d{1,3}(?=\D)|\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|\(?0(?=[\d ()/.-]{1,14}$))"
)


def _pick(seed: Column, position: Column, choices: str) -> Column:
    """One character of ``choices``, chosen by the seed and the position."""
    return F.substr(F.lit(choices), F.pmod(F.xxhash64(seed, position), F.lit(len(choices))).cast("int") + 1, F.lit(1))


# Letters that replace those of each script, then the endings of its female and male given names.
SCRIPTS = {
    r"\p{IsLatin}": ("bcdfghjklmnpqrstvwxz", "a", "o"),
    r"\p{IsCyrillic}": ("абвгдежзиклмнопрстуфхцчшэюя", "а", "н"),
    r"\p{IsGreek}": ("αβγδεζηθικλμνξοπρστυφχψω", "α", "ς"),
    r"\p{IsArmenian}": ("աբգդեզէըթժիլխծկհձղճմյնշոչպջռստր", "ա", "ն"),
    r"\p{IsHebrew}": ("אבגדהוזחטיכלמנסעפצקרשת", "ה", "ן"),
    r"\p{IsArabic}": ("ابتثجحخدذرزسشصضطظعغفقكلمنهوي", "ة", "ن"),
}
VOWEL = r"[aeiouyà-æè-ïò-öù-ý]"


def _respell(value: Column, seed: Column) -> Column:
    """Letters and digits of ``value`` replaced one by one in their own script; everything else stays."""

    def character(x: Column, i: Column, seed: Column) -> Column:
        new = F.when(x.rlike(r"\d"), _pick(seed, i, "0123456789")).when(x.rlike(VOWEL), _pick(seed, i, "aeiou"))
        for script, (letters, _, _) in SCRIPTS.items():
            new = new.when(x.rlike(script), _pick(seed, i, letters))
        return new.when(x.rlike(r"\p{L}"), _pick(seed, i, SCRIPTS[r"\p{IsLatin}"][0])).otherwise(x)

    return let(seed, lambda s: F.array_join(F.transform(F.split(value, ""), lambda x, i: character(x, i, s)), ""))


def canonical(value: Column) -> Column:
    """What all spellings of one value share: digits without country code, or text in lower case without its title."""
    is_number = ~value.rlike(r"\p{L}") & ~value.rlike(rf"^(?:{ADDRESS}|{LONG_ADDRESS})$")
    unspaced = F.when(value.rlike(f"^{ACCOUNT}$"), F.replace(value, F.lit(" "), F.lit(""))).otherwise(value)
    untitled = F.regexp_replace(unspaced, f"^(?:{TITLES}) ", "")
    return F.when(is_number, F.regexp_replace(value, rf"{DIALLED_FIRST}|\D", "")).otherwise(F.lower(untitled))


def _gender(value: Column) -> Column:
    """f or m by the form of address, empty when there is none."""
    return F.when(value.rlike(rf"^(?:{FEMALE_TITLES}) "), "f").when(value.rlike(rf"^(?:{MALE_TITLES}) "), "m").otherwise("")


def _units(value: Column) -> Column:
    """What gets a surrogate of its own, with the gender shown: each part of a name, or the canonical value.

    A surname alone and one after a given name so agree, whatever else is drawn again.
    """

    def named(parts: Column) -> Column:
        return F.transform(
            parts,
            lambda part, i: F.struct(
                part.alias("value"), F.when((i == 0) & (F.size(parts) > 1), _gender(value)).otherwise("").alias("gender")
            ),
        )

    alone = F.array(F.struct(canonical(value).alias("value"), F.lit("").alias("gender")))
    return F.when(value.rlike(f"^(?:{TITLES}) "), let(F.split(canonical(value), " "), named)).otherwise(alone)


def _surrogate(known: Column, gender: Column, key: str, draws: Column) -> Column:
    """The invented form of a unit, of the same kind and length; texts grow by a letter with every fourth draw."""
    seed = F.sha2(F.concat_ws("\n", F.lit(key), known, draws.cast("string")), 256)
    domain = F.sha2(F.concat_ws("\n", F.lit(key), F.substring_index(known, "@", -1)), 256)
    octets = F.array_join(
        F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: F.pmod(F.xxhash64(seed, i), F.lit(254)) + 1), "."
    )

    def grown(text: Column) -> Column:
        return F.concat(text, F.repeat(F.right(text, F.lit(1)), F.floor(draws / 4).cast("int")))

    host = F.substring_index(known, "@", -1)
    email = F.concat(
        _respell(grown(F.substring_index(known, "@", 1)), seed),
        F.lit("@"),
        _respell(F.regexp_replace(host, r"\.[^.]+$", ""), domain),
        F.regexp_extract(host, r"\.[^.]+$", 0),
    )
    ending = F
    for script, (_, female, male) in SCRIPTS.items():
        ending = ending.when(known.rlike(script) & (gender != ""), F.when(gender == "f", female).otherwise(male))
    spelled = _respell(grown(known), seed)
    name = F.coalesce(F.concat(F.regexp_replace(spelled, ".$", ""), ending), spelled)
    access_key = F.concat(F.regexp_extract(known, KEY_START, 0), _respell(F.regexp_replace(known, KEY_START, ""), seed))
    digits = F.array_join(F.transform(F.split(known, ""), lambda x, i: F.when(x == ":", x).otherwise(_pick(seed, i, "0123456789abcdef"))), "")
    return (
        F.when(known.contains("@"), email)
        .when(known.rlike(f"(?i)^(?:{KEY})$"), access_key)
        .when(known.rlike(r"^\d+(?:\.\d+){3}$"), octets)
        .when(known.rlike("^[0-9a-f]{32,}$"), F.substr(F.concat(seed, F.sha2(seed, 256), F.sha2(domain, 256)), F.lit(1), F.length(known)))
        .when(known.contains(":"), digits)
        .when(known.rlike(r"^\d+$"), _respell(known, seed))
        .when(known.rlike(r"^[a-z]{2}\d"), F.concat(F.substr(known, F.lit(1), F.lit(2)), _respell(F.substr(known, F.lit(3)), seed)))
        .otherwise(name)
    )


def _render(value: Column, invented: Column) -> Column:
    """The surrogate in the spelling of ``value``: its punctuation, country code, title and capitals."""

    def filled(spelled: Column, replaced: str) -> Column:
        """``spelled`` with its characters of the class ``replaced`` taken from the surrogate in order."""

        def character(x: Column, i: Column) -> Column:
            before = F.length(F.regexp_replace(F.substr(spelled, F.lit(1), i), f"[^{replaced}]", ""))
            return F.when(x.rlike(f"[{replaced}]"), F.substr(invented, before + 1, F.lit(1))).otherwise(x)

        return F.array_join(F.transform(F.split(spelled, ""), character), "")

    code = F.regexp_extract(value, DIALLED_FIRST, 0)
    number = F.concat(code, filled(F.substr(value, F.length(code) + 1, F.length(value)), r"\d"))
    capitals = F.array_join(
        F.zip_with(F.split(value, ""), F.split(invented, ""), lambda x, y: F.when(x.rlike(r"\p{Lu}"), F.upper(y)).otherwise(y)), ""
    )
    title = F.regexp_extract(value, rf"^(?:{TITLES}) ", 0)
    return (
        F.when(invented.rlike(r"^\d+$") & ~value.rlike(r"\p{L}"), number)
        .when(value.rlike(f"^{ACCOUNT}$"), F.upper(filled(value, r"\dA-Z")))
        .when(title != "", F.concat(title, F.initcap(invented)))
        .when(value == F.upper(value), F.upper(invented))
        .when(value.rlike(f"^(?:{KEY})$"), capitals)
        .otherwise(invented)
    )


def _values(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))


def _is_word(value: Column) -> Column:
    """Whether a match is a capitalised word and no secret made of letters."""
    return value.rlike(r"^\p{Lu}\p{L}+$") & ~value.rlike(f"^(?:{SECRET}|{KEY})$")


def _titled(values: Column) -> Column:
    return F.array_distinct(F.filter(values, lambda x: x.rlike(f"^(?:{NAME})$")))


def _mentions(text: Column) -> Column:
    """The number of personal values in the text, with names that stand without a form of address."""

    def counted(values: Column) -> Column:
        return let(
            F.flatten(F.transform(_titled(values), lambda x: F.split(canonical(x), " "))),
            lambda parts: F.size(values)
            + F.when(F.size(parts) == 0, 0).otherwise(
                F.size(
                    F.filter(
                        F.regexp_extract_all(text, F.lit(f"{PERSONAL}|{CAPITALISED}"), F.lit(0)),
                        lambda x: F.array_contains(parts, F.lower(x)) & _is_word(x),
                    )
                )
            ),
        )

    return let(_values(text), counted)


def special_values(docs: DataFrame, key: str) -> DataFrame:
    """(value, draws, gender) of the units whose surrogate a mention alone does not tell.

    Their first surrogate is another's surrogate or real value, or their forms
    of address differ in the gender they show. After MOST_DRAWS a unit keeps its
    surrogate even so: that takes a corpus with most numbers of one length.
    """
    checkpoint_dir(docs.sparkSession)
    values = (
        docs.select(F.explode(F.array_distinct(_values(F.col("text")))).alias("found"))
        .select(F.inline(_units(F.col("found"))))
        .groupBy("value")
        .agg(F.max("gender").alias("gender"), (F.min("gender") != F.max("gender")).alias("mixed"))
        .withColumn("draws", F.lit(0))
        .checkpoint()
    )
    while True:
        drawn = values.withColumn("surrogate", _surrogate(F.col("value"), F.col("gender"), key, F.col("draws")))
        shared = drawn.groupBy("surrogate").agg(F.min("value").alias("owner"), F.count("*").alias("n")).filter("n > 1")
        twice = drawn.join(shared, "surrogate").filter("value != owner").select("value")
        real = drawn.join(values.select(F.col("value").alias("surrogate")), "surrogate", "left_semi").select("value")
        again = twice.unionByName(real).distinct().withColumn("again", F.lit(1))
        again = again.join(values.filter(F.col("draws") < MOST_DRAWS), "value", "left_semi").checkpoint()
        if again.isEmpty():
            return values.filter("draws > 0 OR mixed").select("value", "draws", "gender")
        values = (
            values.join(again, "value", "left")
            .select("value", "gender", "mixed", (F.col("draws") + F.coalesce("again", F.lit(0))).alias("draws"))
            .checkpoint()
        )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every personal value in ``text`` replaced; other columns unchanged.

    ``key`` decides the surrogates: the same key gives the same ones in every
    run over the same corpus, and without it they cannot be traced back.
    """
    special = special_values(docs, key).checkpoint()
    few = special.count() <= RETRIES_TO_BROADCAST
    affected = (
        docs.select(F.xxhash64("text").alias("text_key"), F.explode(F.array_distinct(_values(F.col("text")))).alias("found"))
        .select("text_key", F.inline(_units(F.col("found"))))
        .drop("gender")
        .join(F.broadcast(special) if few else special, "value")
        .distinct()
        .groupBy("text_key")
        .agg(F.map_from_entries(F.collect_list(F.struct("value", F.struct("draws", "gender")))).alias("special"))
    )
    if special.isEmpty():
        tagged = docs.select(F.struct("*").alias("row"), F.lit(None).cast("map<string,struct<draws:int,gender:string>>").alias("special"))
    else:
        rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
        tagged = rows.join(affected, "text_key", "left").select("row", "special")

    def invented(value: Column) -> Column:
        def one(unit: Column) -> Column:
            own = F.get(F.map_values(F.map_filter("special", lambda k, v: k == unit["value"])), F.lit(0))
            gender = F.coalesce(own["gender"], unit["gender"])
            return _surrogate(unit["value"], gender, key, F.coalesce(own["draws"], F.lit(0)))

        return F.array_join(F.transform(_units(value), one), " ")

    def rendered(value: Column) -> Column:
        return let(invented(value), lambda new: _render(value, new))

    def rewritten(pattern: str, replaced: Callable[[Column], Column]) -> Column:
        pieces = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), replaced)
        return F.array_join(
            F.zip_with(F.split(text, pattern), pieces, lambda plain, new: F.concat(plain, F.coalesce(new, F.lit("")))), ""
        )

    def with_names(parts: Column) -> Column:
        """The text rewritten, where ``parts`` are the words of its names with their invented forms."""

        def replaced(value: Column) -> Column:
            part = F.get(F.filter(parts, lambda x: x["known"] == F.lower(value)), F.lit(0))["invented"]
            spelled = F.when(value == F.upper(value), F.upper(part)).otherwise(F.initcap(part))
            return F.when(_is_word(value), F.coalesce(spelled, value)).otherwise(rendered(value))

        return F.when(F.size(parts) > 0, rewritten(f"{PERSONAL}|{CAPITALISED}", replaced)).otherwise(
            rewritten(PERSONAL, rendered)
        )

    text = F.col("row.text")
    names = F.flatten(
        F.transform(
            _titled(_values(text)),
            lambda x: F.zip_with(
                F.split(canonical(x), " "),
                F.split(invented(x), " "),
                lambda known, new: F.struct(known.alias("known"), new.alias("invented")),
            ),
        )
    )
    safe = F.when(text.rlike(PERSONAL), let(names, with_names)).otherwise(text)
    return tagged.select(
        *(safe.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in docs.columns)
    )


def surrogate_key(spark: SparkSession) -> str:
    """The key in the session's ``spark.paylens.surrogateKey``; the default suits trials only, as anyone can read it here."""
    return spark.conf.get("spark.paylens.surrogateKey", "trial")


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with invented values in place of personal data, and how many were replaced."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = docs.withColumn("n_replaced", F.when(F.col("text").isNull(), 0).otherwise(_mentions(F.col("text"))))
    return replace_personal_data(counted, surrogate_key(spark))
