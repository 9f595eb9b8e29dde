"""Personal data: every email, phone, address, card, id and name gets a keyed stand-in.

Built from DataFrame functions alone. A stand-in has the kind and format of the original: digits
stay digits, separators and upper case stay in place, names keep gender and script. The same
original gets the same stand-in in every document, two originals never share one, and no
stand-in equals an original of the collection.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.session import materialize

_MALE = "Mr|Herr|Herrn|Monsieur|Señor|Sr|господин"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Señorita|Sra|госпожа"
# A capitalised word. The look ahead comes first: it is cheap, and most places fail it.
_WORD = r"(?=\p{Lu})(?<![\p{L}\p{M}\p{N}])\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]++"
# All names after a title: any number of given names and initials, then the surname.
_DEGREE = r"(?:(?:Dr|Prof)\.? |\p{Lu}\. )*+"
_NAMES = rf"{_DEGREE}{_WORD}(?:(?:-| {_DEGREE})(?!(?:{_MALE}|{_FEMALE})\b){_WORD})*+"
TITLED_NAMES = {kind: rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{titles})\.? ){_NAMES}" for kind, titles in (("given_m", _MALE), ("given_f", _FEMALE))}
NAME_KINDS = ("surname", "given_f", "given_m")

# What is found, in the order in which it is replaced.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=\d)(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "card": r"(?=\d)(?<![\d.-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\d-])",
    "phone": r"(?=[+(\d])(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|(?<=\+\d{1,3}[ .-]?)\d{2,4}[ .-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)",
    "ssn": r"(?=\d)(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "local_phone": r"(?=\d)(?<![\d+.,/-])(?<!(?<!\d)\d{1,3} (?=\d{3} \d{3}(?!\d)))(?:(?:1[ .-])?\d{3}([.-])\d{3}\1\d{4}"
                   r"|[2-9]\d{2} \d{3} \d{4}|[2-9]\d{2}-\d{4}|8[ -]\d{3}[ -]\d{3}[ -]\d{2}[ -]\d{2}"
                   r"|0\d([ .-]?)\d{2}(?:\2\d{2}){3}|0\d{2,4}[ /-]\d{3,8}(?:[ -]\d{2,5}){0,2})(?![\d/-]|[.,]\d)",
}
# Every text with something to replace has one of these.
HINT = rf"[0-9@]|(?:{_MALE}|{_FEMALE})\.? \p{{Lu}}"

# Syllables and endings of made-up names, by script.
_SYLLABLES = {"latin": "ba be bo da de do fa fe ga go ha he ka ko la le lo ma me mo na ne no pa pe ra re ro sa se ta to va ve wa za",
              "cyrillic": "ба бе бо ва ве го да де до за зо ка ко ла ле ло ма ме мо на не но па пе ра ре ро са се та те то фа ха"}
_ENDINGS = {"latin": {"given_m": "rin ron dan mil bert las", "given_f": "lia rina nela dora mira sana", "surname": "ner mann sen tier les dal"},
            "cyrillic": {"given_m": "рин дан мил слав тон лас", "given_f": "лия рина нела дора мира сана", "surname": "нко рук дзе лян вич чук"}}
# After so many draws stand-ins get longer, by a syllable or a digit.
_DRAWS_PER_LENGTH = 3


def stand_in(kind: Column, value: Column, draw: int, key: str) -> Column:
    """The ``draw``-th stand-in for an original: a function of the secret key and the original.

    Later draws are longer, so their number has no bound. Names are in lower case.
    """
    longer = draw // _DRAWS_PER_LENGTH
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, F.lit(str(draw))), 256)
    more = [F.pmod(F.xxhash64(seed, F.lit(f"more {i}")), F.lit(10)).cast("string") for i in range(longer)]
    cases = {
        "email": F.concat(_same_format(F.substring_index(value, "@", 1), seed), *more, F.lit("@"), _letters(_domain_seed(value, key)), F.lit(".example")),
        "ip": F.concat(F.lit("2001:db8"), *[F.concat(F.lit(":"), F.substring(seed, 4 * i + 1, 4)) for i in range(6)]) if longer else F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (F.pmod(F.xxhash64(seed, i), F.lit(254)) + 1).cast("string")), "."),
        "card": F.concat(_card(value, seed), *more),
        "phone": F.concat(F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .(-]))?", 0),
                          _same_format(F.regexp_replace(value, r"^\+\d{1,3}(?=[ .(-])", ""), seed), *more),
        "ssn": F.concat(_same_format(value, seed), *more),
        "local_phone": F.concat(F.regexp_extract(value, "^0?", 0), _same_format(F.regexp_replace(value, "^0", ""), seed), *more),
        **{kind_: _name(value, seed, kind_, 3 + longer) for kind_ in NAME_KINDS},
    }
    return reduce(lambda rest, case: F.when(kind == case[0], case[1]).otherwise(rest), cases.items(), F.lit(None).cast("string"))


def _pick(choices: str, seed: Column, place: Column | int) -> Column:
    words = F.array(*[F.lit(w) for w in choices.split()])
    return F.element_at(words, (F.pmod(F.xxhash64(seed, F.lit(place) if isinstance(place, int) else place), F.size(words)) + 1).cast("int"))


def _letters(seed: Column) -> Column:
    return F.concat(*[_pick(_SYLLABLES["latin"], seed, i) for i in range(5)])


def _domain_seed(value: Column, key: str) -> Column:
    """Addresses at one domain keep a domain in common."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit("domain"), F.lower(F.substring_index(value, "@", -1))), 256)


def _same_format(value: Column, seed: Column) -> Column:
    """Digits become digits, letters letters of the same case; the rest stays."""
    def swap(char: Column, place: Column) -> Column:
        number = F.xxhash64(seed, place)
        letter = F.char(F.pmod(number, F.lit(26)) + 97)
        return (F.when(char.rlike("^[0-9]$"), F.pmod(number, F.lit(10)).cast("string"))
                .when(char.rlike("^[a-z]$"), letter).when(char.rlike("^[A-Z]$"), F.upper(letter)).otherwise(char))
    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _card(value: Column, seed: Column) -> Column:
    """Sixteen digits with the first one kept, grouped as before, with a valid check digit."""
    digits = F.concat(F.array(F.substring(value, 1, 1).cast("int")), F.transform(
        F.sequence(F.lit(1), F.lit(14)), lambda i: F.pmod(F.xxhash64(seed, i), F.lit(10)).cast("int")))
    total = F.aggregate(F.transform(digits, lambda d, i: F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)),
                        F.lit(0), lambda a, b: a + b)
    plain = F.concat(F.array_join(digits.cast("array<string>"), ""), F.pmod(-total, F.lit(10)).cast("string"))
    between = F.regexp_extract(value, r"^\d{4}([ -]?)", 1)
    return F.concat_ws("", *[x for i in range(4) for x in ([between] if i else []) + [F.substring(plain, 4 * i + 1, 4)]])


def _name(value: Column, seed: Column, kind: str, syllables: int) -> Column:
    made = {script: F.concat(*[_pick(_SYLLABLES[script], seed, i) for i in range(syllables)], _pick(_ENDINGS[script][kind], seed, syllables))
            for script in _SYLLABLES}
    return F.when(value.rlike(r"\p{IsCyrillic}"), made["cyrillic"]).otherwise(made["latin"])


def find_originals(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row (text_key, kind, value) per distinct original of each distinct text."""
    texts = docs.where(F.col(text_col).rlike(HINT)).select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    found = F.flatten(F.array(*[_found(kind, pattern) for kind, pattern in PATTERNS.items()],
                              *[_found_names(given, pattern) for given, pattern in TITLED_NAMES.items()]))
    return texts.select("text_key", F.explode(F.array_distinct(found)).alias("f")).select("text_key", "f.*").distinct()


def _found(kind: str, pattern: str) -> Column:
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    return F.transform(values, lambda value: F.struct(F.lit(kind).alias("kind"), value.alias("value")))


def _found_names(given: str, pattern: str) -> Column:
    """The words of all names after a title, in lower case; the last name is the surname."""
    def words(name: Column, kind: Column) -> Column:
        return F.transform(F.filter(F.regexp_extract_all(name, F.lit(_WORD), F.lit(0)), lambda word: ~word.isin("Dr", "Prof")),
                           lambda word: F.struct(kind.alias("kind"), F.lower(word).alias("value")))

    def split(run: Column) -> Column:
        names = F.split(run, " ")
        return F.flatten(F.transform(names, lambda name, i: words(name, F.when(i == F.size(names) - 1, "surname").otherwise(given))))

    return F.flatten(F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), split))


def assign_stand_ins(originals: DataFrame, key: str) -> DataFrame:
    """One row (kind, value, stand_in) per original; stand-ins differ from each other and from all originals.

    Everyone draws; of those that drew the same, the first original keeps it, and the others
    draw again, until none is left. As stand-ins grow with the draws, there are enough for
    any number of originals.
    """
    pending = materialize(originals.select("kind", "value").distinct())
    names = pending.select("kind", F.col("value").alias("stand_in"))
    settled = None
    for draw in count():
        drawn = pending.withColumn("stand_in", stand_in(F.col("kind"), F.col("value"), draw, key))
        taken = names if settled is None else names.unionByName(settled.select("kind", "stand_in"))
        won = materialize(drawn.groupBy("kind", "stand_in").agg(F.min("value").alias("value"))
                          .join(taken, ["kind", "stand_in"], "left_anti").select("kind", "value", "stand_in"))
        settled = won if settled is None else settled.unionByName(won)
        pending = materialize(pending.join(won, ["kind", "value"], "left_anti"))
        if pending.isEmpty():
            return settled


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with stand-ins in the texts and the number of replacements in n_replaced.

    The other columns and all rows stay; null and empty texts stay as they are. Texts that
    hold nothing to replace are passed on unchanged and are not shuffled. A column that is
    already named n_replaced is replaced; names that begin with ``pii_`` are reserved.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "n_replaced"]
    originals = materialize(find_originals(docs, text_col))
    stand_ins = originals.join(assign_stand_ins(originals, key), ["kind", "value"])
    maps = materialize(stand_ins.groupBy("text_key").agg(F.map_from_entries(F.collect_list(
        F.struct(F.concat_ws(":", "kind", "value"), "stand_in"))).alias("pii_stand_ins")).withColumnRenamed("text_key", "pii_map_key"))
    hinted = F.coalesce(F.col(text_col).rlike(HINT), F.lit(False))
    touched = docs.where(hinted).select(*kept, F.xxhash64(text_col).alias("pii_text_key")).join(
        maps, F.col("pii_text_key") == F.col("pii_map_key"), "left")
    changed = touched.withColumn("n_replaced", F.lit(0).cast("long"))
    for kind, pattern in PATTERNS.items():
        found = F.when(F.col("pii_stand_ins").isNotNull(), F.regexp_extract_all(text_col, F.lit(pattern), F.lit(0)))
        changed = changed.withColumn("pii_found", found).withColumns({
            text_col: F.when(F.size("pii_found") > 0, _replaced(F.col(text_col), kind, pattern)).otherwise(F.col(text_col)),
            "n_replaced": F.col("n_replaced") + F.greatest(F.coalesce(F.size("pii_found"), F.lit(0)), F.lit(0))})
    named = F.exists(F.map_keys("pii_stand_ins"), lambda k: F.substring_index(k, ":", 1).isin(*NAME_KINDS))
    changed = changed.withColumn("pii_found", F.when(named, F.regexp_extract_all(text_col, F.lit(_WORD), F.lit(0)))).withColumns({
        text_col: F.when(F.size("pii_found") > 0, _renamed(F.col(text_col))).otherwise(F.col(text_col)),
        "n_replaced": F.col("n_replaced") + F.greatest(F.coalesce(F.size(F.filter(
            "pii_found", lambda word: _name_for(word).isNotNull())), F.lit(0)), F.lit(0))})
    changed = changed.select(*kept, "n_replaced")
    return docs.where(~hinted).select(*kept, F.lit(0).cast("long").alias("n_replaced")).unionByName(changed)


def _replaced(text: Column, kind: str, pattern: str) -> Column:
    """The text with each match exchanged; stand-ins of earlier kinds are no originals and stay."""
    pairs = F.zip_with(F.split(text, pattern, -1), F.col("pii_found"), lambda gap, value: F.concat(gap, F.coalesce(
        F.try_element_at(F.col("pii_stand_ins"), F.concat(F.lit(kind + ":"), value)), value, F.lit(""))))
    return F.array_join(pairs, "")


def _name_for(word: Column) -> Column:
    """The stand-in for a word that is a name in its document, in the word's case; else null."""
    made = F.coalesce(*[F.try_element_at(F.col("pii_stand_ins"), F.concat(F.lit(kind + ":"), F.lower(word))) for kind in NAME_KINDS])
    return F.when(word == F.upper(word), F.upper(made)).otherwise(F.initcap(made))


def _renamed(text: Column) -> Column:
    """The text with every mention of its names exchanged, with a title or without."""
    return F.array_join(F.zip_with(F.split(text, _WORD, -1), F.col("pii_found"), lambda gap, word: F.concat(
        gap, F.coalesce(_name_for(word), word, F.lit("")))), "")
