"""Replace personal data and secrets by keyed surrogates of the same type and format.

The same entity gets the same surrogate in every document, and different entities get different
ones. Numbers and secrets go through a keyed permutation of all those of their form, which is
one-to-one and sends none to itself; e-mail addresses and names get letters from a keyed digest, and
a pass over the corpus checks that no two of them meet. Everything is a column expression over one row; only the
check moves data, one row per distinct entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.permutation import permute, unpermute
from ledgerlake.llm.text import bind, full_text
from ledgerlake.session import shared_dir

# Forms of address by the gender that they tell, if any.
TITLES = {
    "male": ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Господин", "господин", "г-н"],
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Госпожа", "госпожа", "г-жа"],
    "any": ["Dr", "Doctor", "Prof", "Professor", "Mx", "Rev", "Доктор", "доктор", "Профессор", "профессор"],
}
# What invented given names of a gender begin with, by script.
GIVEN_NAMES = {
    "latin": {"male": ["Adam", "Bruno", "David", "Felix", "Hugo", "Jonas", "Leo", "Martin"],
              "female": ["Anna", "Clara", "Emma", "Julia", "Laura", "Maria", "Nora", "Sophie"]},
    "cyrillic": {"male": ["Антон", "Борис", "Иван", "Максим", "Олег", "Павел", "Роман", "Юрий"],
                 "female": ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"]},
}
# Consonants and vowels that make up invented names.
SOUNDS = {"latin": ("bdfgklmnprstvz", "aeio"), "cyrillic": ("бвгдзклмнпрст", "аеио")}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_GROUP = r"[\da-fA-F]{1,4}"
# Runs of letters never give back what they took, so a word of any length needs no stack.
_APOSTROPHE = r"['’](?![sS](?!\p{L}))"         # not that of a possessive
_NAME_WORD = rf"\p{{Lu}}(?:\p{{L}}++|(?={_APOSTROPHE}\p{{L}}))(?:{_APOSTROPHE}\p{{L}}++){{0,3}}"
_NAME = rf"{_NAME_WORD}(?:[ -]{_NAME_WORD}){{0,2}}"
# In capitals the full stop is needed, as "MS" and "DR" mean other things too.
_ALL_TITLES = [t for titles in TITLES.values() for t in titles]
_TITLE = rf"(?:(?:{'|'.join(_ALL_TITLES)})\.? |(?:{'|'.join(t.upper() for t in _ALL_TITLES)})\. )++"
PATTERNS = {
    # Domain names have 127 parts at most.
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+\-]{0,254}+@[\p{L}\p{N}\-]+(?:\.[\p{L}\p{N}\-]+){0,125}\.\p{L}{2,}+",
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\p{{N}})",
    # Short forms of version 6 have a digit, which tells them from qualified names in source code.
    "ip6": rf"(?:(?:{_GROUP}:){{7}}{_GROUP}|(?=[a-fA-F:]*\d)(?:{_GROUP}:){{1,6}}(?::{_GROUP}){{1,6}})(?![\p{{L}}\p{{N}}:])",
    # With a country code; ten digits in threes and four; from a leading zero on, as area code and
    # number, in three parts or in pairs; without any gap, unless it is part of a decimal number.
    "phone": r"(?:\+\d{1,3}[ .\-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .\-]?\d{2,4}){2,4}"
             r"|(?:\d{1,3}[ .\-]?(?=\()|\d{1,3}[ .\-])?(?:\(\d{3}\)[ .\-]?\d{3}[ .\-]?|\(?\d{3}\)?[ .\-]\d{3}[ .\-])\d{4}"
             r"|\(?0\d{2,4}\)?[ /\-]\d{5,8}|\(?0\d{1,4}\)?[ \-]\d{3,4}[ \-]\d{3,4}"
             r"|0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})"
             r"|(?<!\d[.,])(?:[2-9]\d{9}|0[1-9]\d{8,9})(?![.,]\d))(?!\p{N})",
    "social": r"\d{3}-\d{2}-\d{4}(?!\p{N})",
    "card": r"(?:\d{13,18}|[3-6]\d{18}|[3-6]\d{3}(?:[ \-]\d{4}){3}(?:[ \-]\d{3})?|3[47]\d\d[ \-]\d{6}[ \-]\d{5})(?!\p{N})",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\p{N}])",
    "secret": r"(?:(?=[a-fA-F]*\d)(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)|AKIA[0-9A-Z]{16}|gh[opsu]_\w{36}|sk-\w{20,}"
              r"|(?<=(?i:token|secret|password|api.key) ?[=:] ?[\"']?)(?=\S*\d)"
              r"(?=[\w+/\-]{8})[_+/\-]*+[a-zA-Z\d][\w+/\-]*)(?![\p{L}\p{N}])",
    "name": _TITLE + _NAME,
}
# An entity never starts inside a word or number. An opening bracket or plus sign may come first.
ENTITY = r"(?<![\p{L}\p{N}])(?:" + "|".join(PATTERNS.values()) + ")"


def _letters(digest: Column, alphabet: Column | str, start: Column | int, n: Column | int) -> Column:
    """``n`` characters of the alphabet, picked by the digest's bytes from ``start`` on."""
    alphabet = F.lit(alphabet) if isinstance(alphabet, str) else alphabet
    pick = lambda i: F.substr(alphabet, _byte(digest, i) % F.length(alphabet) + 1, F.lit(1))
    start, n = F.lit(start), F.lit(n)
    return F.array_join(F.transform(F.sequence(start, start + n - 1), pick), "")


def _byte(digest: Column, i: Column) -> Column:
    """Two bytes of a SHA-512 in hexadecimal, as a number; positions beyond its end start again."""
    return F.conv(F.substr(digest, (i * 2) % 124 + 1, F.lit(4)), 16, 10).cast("int")


def _digest(value: Column, key: str) -> Column:
    return F.sha2(F.concat(F.lit(key + "/"), value), 512)


def _power(n: Column) -> Column:
    return F.get(F.array(*[F.lit(10 ** i).cast("long") for i in range(10)]), n)


def _digits(entity: Column) -> Column:
    return F.regexp_replace(entity, r"\D", "")


def _another(number: Column, a: Column | int, b: Column | int, key: str) -> Column:
    """The number that comes next in a keyed order of 0 .. a * b - 1: one-to-one, and never itself."""
    return unpermute((permute(number, a, b, key) + 1) % (F.lit(a) * b), a, b, key)


def _shuffled(digits: Column, key: str) -> Column:
    """Another number of the same length (at most 18 digits)."""
    def place(d: Column) -> Column:
        half = F.floor(F.length(d) / 2).cast("int")
        grid = F.struct(_power(F.length(d) - half).alias("a"), _power(half).alias("b"))
        new = bind(grid, lambda g: _another(d.cast("long"), g["a"], g["b"], key))
        return F.lpad(new.cast("string"), F.length(d), "0")
    return bind(digits, place)


def _fill(form: Column, new: Column, place: str = r"\d") -> Column:
    """Put new characters in the places of the old ones."""
    gaps = F.split(form, place)
    return F.array_join(F.zip_with(gaps, F.split(new, ""), lambda gap, c: F.concat(
        gap, F.coalesce(c, F.lit("")))), "")


def _check_digit(digits: Column) -> Column:
    """The digit that completes a card number by the Luhn rule."""
    doubled = lambda d, i: F.when(i % 2 == 0, F.floor(d * 2 / 10) + d * 2 % 10).otherwise(d)
    ciphers = F.transform(F.reverse(F.split(digits, "")), lambda d: d.cast("int"))
    total = F.aggregate(F.transform(ciphers, doubled), F.lit(0).cast("long"), lambda a, d: a + d)
    return F.pmod(-total, F.lit(10))


def _phone(entity: Column, key: str) -> Column:
    """Keep what comes before the last ten digits, the country code."""
    return bind(_digits(entity), lambda d: _fill(entity, F.concat(
        F.substr(d, F.lit(1), F.greatest(F.length(d) - 10, F.lit(0))), _shuffled(F.right(d, F.lit(10)), key))))


def _card(entity: Column, key: str) -> Column:
    """Keep the first digit, and a right check digit right."""
    def number(d: Column) -> Column:
        body = lambda x: F.substr(x, F.lit(1), F.length(x) - 1)
        off = F.right(d, F.lit(1)).cast("int") - _check_digit(body(d))
        new = F.concat(F.left(d, F.lit(1)), _shuffled(F.substr(d, F.lit(2), F.length(d) - 2), key))
        return _fill(entity, bind(new, lambda n: F.concat(
            n, F.pmod(_check_digit(n) + off, F.lit(10)).cast("string"))))
    return bind(_digits(entity), number)


def _ip(entity: Column, key: str) -> Column:
    """Keep the first part, which tells the kind of network."""
    def address(part: Column) -> Column:
        number = part[1].cast("int") * 65536 + part[2].cast("int") * 256 + part[3].cast("int")
        new = _another(number.cast("long"), 4096, 4096, key)
        return bind(new, lambda n: F.concat_ws(".", part[0], *[
            (F.shiftright(n, bits) % 256).cast("string") for bits in (16, 8, 0)]))
    return bind(F.split(entity, r"\."), address)


def _ip6_digits(entity: Column) -> Column:
    """All 32 digits of an address, whatever its notation."""
    groups = lambda half: F.array_remove(F.split(F.substring_index(F.lower(entity), "::", half), ":"), "")
    before = groups(1)
    after = F.when(F.contains(entity, F.lit("::")), groups(-1)).otherwise(F.array().cast("array<string>"))
    zeros = F.array_repeat(F.lit("0"), F.greatest(8 - F.size(before) - F.size(after), F.lit(0)))
    return F.array_join(F.transform(F.concat(before, zeros, after), lambda g: F.lpad(g, 4, "0")), "")


def _ip6(entity: Column, key: str) -> Column:
    """Keep the first group, which tells the kind of network, and write all groups out."""
    def address(digits: Column) -> Column:
        rest = F.substr(digits, F.lit(5))
        new = _next_of_form(rest, F.transform(F.split(rest, ""), lambda _: F.lit("0123456789abcdef")), key)
        return F.concat(F.left(digits, F.lit(4)), F.regexp_replace(new, "(.{4})", ":$1"))
    return bind(_ip6_digits(entity), address)


def _email(entity: Column, key: str, longer: int) -> Column:
    """Addresses of one domain stay together; ``.example`` belongs to nobody."""
    abc = "abcdefghijklmnopqrstuvwxyz"
    address = F.lower(entity)
    domain = _digest(F.substring_index(address, "@", -1), key)
    return F.concat(_letters(_digest(address, key), abc, 0, 12 + 4 * longer), F.lit("@"),
                    _letters(domain, abc, 0, 8 + 2 * longer), F.lit(".example"))


def _alphabets(entity: Column) -> Column:
    """For each character of a secret those that may take its place; signs stay.

    Letters may turn into any letter up to the last one beyond F; from there on they keep to their
    side of it. So hexadecimal strings stay hexadecimal, and no other string becomes one.
    """
    last = F.length(F.regexp_extract(entity, "^.*[g-zG-Z]", 0))

    def choices(last: Column, c: Column, i: Column) -> Column:
        free = i + 1 < last
        small = (F.when(free, "abcdefghijklmnopqrstuvwxyz").when(c.rlike("[a-fA-F]"), "abcdef")
                 .otherwise("ghijklmnopqrstuvwxyz"))
        return (F.when(c.rlike("[0-9]"), "0123456789").when(c.rlike("[a-z]"), small)
                .when(c.rlike("[A-Z]"), F.upper(small)).otherwise(c))
    return bind(last, lambda n: F.transform(F.split(entity, ""), lambda c, i: choices(n, c, i)))


def _next_of_form(entity: Column, alphabets: Column, key: str) -> Column:
    """The string that comes next in a keyed order of all those with characters from ``alphabets``.

    Each round shifts every other character by a keyed digest of the rest. After four rounds all
    characters move on by one, and the rounds are undone in reverse.
    """
    def scrambled(abc: Column) -> Column:
        def one_round(places: Column, k: Column) -> Column:
            turn = F.when(k > 4, 8 - k).otherwise(k)
            rest = F.transform(places, lambda p, i: F.when(i % 2 == turn % 2, "").otherwise(p.cast("string")))
            seen = F.concat_ws("/", turn.cast("string"), F.array_join(abc, ""), F.array_join(rest, ","))
            step = lambda d, i: (F.when(k == 4, 1).when(i % 2 != turn % 2, 0)
                                 .when(k > 4, -_byte(d, i)).otherwise(_byte(d, i)))
            return bind(_digest(seen, key), lambda d: F.transform(
                places, lambda p, i: F.pmod(p + step(d, i), F.length(F.get(abc, i)))))
        start = F.zip_with(F.split(entity, ""), abc, lambda c, choices: F.instr(choices, c) - 1)
        places = F.aggregate(F.sequence(F.lit(0), F.lit(8)), start, one_round)
        return F.array_join(F.zip_with(abc, places, lambda choices, p: F.substr(choices, p + 1, F.lit(1))), "")
    return bind(alphabets, scrambled)


def _secret(entity: Column, key: str) -> Column:
    """Digits for digits, capitals for capitals."""
    digits = _digits(entity)
    return (F.when(~entity.rlike("[a-zA-Z]") & (F.length(digits) <= 18), _fill(entity, _shuffled(digits, key)))
            .otherwise(_next_of_form(entity, _alphabets(entity), key)))


def _iban(entity: Column, key: str) -> Column:
    """Keep the country, and right check digits right."""
    def remainder(country: Column, account: Column) -> Column:
        value = lambda c: F.conv(c, 36, 10).cast("int")
        return F.aggregate(F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), lambda rest, c: (
            (rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97).cast("int"))

    def number(old: Column) -> Column:
        country, account = F.left(old, F.lit(2)), F.substr(old, F.lit(5))
        same_kind = F.transform(F.split(account, ""), lambda c: F.when(
            c.rlike("[0-9]"), "0123456789").otherwise("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        off = F.substr(old, F.lit(3), F.lit(2)).cast("int") + remainder(country, account)
        return bind(_next_of_form(account, same_kind, key), lambda new: F.concat(country, F.lpad(F.pmod(
            off - remainder(country, new), F.lit(100)).cast("string"), 2, "0"), new))
    return _fill(entity, bind(F.replace(entity, F.lit(" "), F.lit("")), number), "[A-Z0-9]")


def _invented(word: Column, key: str, sounds: Column, syllables: int) -> Column:
    """A name of consonants and vowels in turn."""
    sound = lambda digest: lambda i: _letters(digest, F.get(sounds, i % 2), i, 1)
    return bind(_digest(word, key), lambda d: F.initcap(F.array_join(
        F.transform(F.sequence(F.lit(0), F.lit(2 * syllables - 1)), sound(d)), "")))


def _name_words(entity: Column, key: str, longer: int) -> Column:
    """(word, new) of each given name and the family name, which comes last. Each has a surrogate of
    its own, whatever the names beside it, and in capitals the same one in capitals. The form of
    address tells the gender, the word itself its script."""
    title = F.lower(F.regexp_extract(entity, "^[^ .]+", 0))
    said = lambda gender: title.isin(sorted({t.lower() for t in TITLES[gender]}))
    names = F.split(F.regexp_replace(entity, "^" + _TITLE, ""), " ")
    half = len(GIVEN_NAMES["latin"]["male"])
    scripts = [(" ".join(GIVEN_NAMES[s]["male"] + GIVEN_NAMES[s]["female"]), *SOUNDS[s]) for s in GIVEN_NAMES]

    def person(first: Column) -> Column:
        def renamed(word: Column, i: Column) -> Column:
            def invented(script: Column) -> Column:
                same, sounds = F.lower(word), F.slice(script, 2, 2)
                pick = F.pmod(_byte(_digest(same, key), F.lit(40)), first["n"]) + first["start"]
                end = i == F.size(names) - 1
                tail = _invented(same, key, sounds, F.when(end, 5 + longer).otherwise(4 + longer))
                return F.when(end, tail).otherwise(F.concat(F.get(F.split(script[0], " "), pick), F.lower(tail)))
            script = F.get(F.lit([list(s) for s in scripts]), word.rlike(r"\p{IsCyrillic}").cast("int"))
            return F.struct(word.alias("word"), bind(bind(script, invented), lambda n: F.when(
                word == F.upper(word), F.upper(n)).otherwise(n)).alias("new"))
        return F.transform(names, renamed)

    return bind(F.struct(F.when(said("female"), half).otherwise(0).alias("start"),
                         F.when(said("any"), 2 * half).otherwise(half).alias("n")), person)


def _person(entity: Column, key: str, longer: int) -> Column:
    """(word, new) for a form of address with its names, which keeps the form of address, and for each
    of the names alone, as written and in the other case."""
    def cases(w: Column) -> Column:
        small = lambda x: F.array_join(F.transform(F.split(x, "-"), lambda part: F.initcap(part)), "-")
        other = lambda x: F.when(w["word"] == F.upper(w["word"]), small(x)).otherwise(F.upper(x))
        return F.array(w, F.struct(other(w["word"]).alias("word"), other(w["new"]).alias("new")))

    def all_of(words: Column) -> Column:
        new = F.array_join(F.transform(words, lambda w: w["new"]), " ")
        full = F.struct(entity.alias("word"), F.concat(F.regexp_extract(entity, "^" + _TITLE, 0), new).alias("new"))
        return F.concat(F.array(full), F.flatten(F.transform(words, cases)))
    return bind(_name_words(entity, key, longer), all_of)


def _is_name(entity: Column) -> Column:
    return entity.rlike("^" + _TITLE)


def _kind(entity: Column) -> Column:
    """What an entity other than a name is, told by its form."""
    kinds = F.when(F.contains(entity, F.lit("@")), "email")
    for kind in ("ip", "ip6", "social", "card", "phone", "iban"):
        kinds = kinds.when(entity.rlike(f"^(?:{PATTERNS[kind]})$"), kind)
    return kinds.otherwise("secret")


def surrogate(entity: Column, kind: Column, key: str, longer: int = 0) -> Column:
    """The replacement of an entity other than a name; ``longer`` lengthens those picked by a digest."""
    return (F.when(kind == "email", _email(entity, key, longer))
            .when(kind == "ip", _ip(entity, key))
            .when(kind == "ip6", _ip6(entity, key))
            .when(kind == "social", _fill(entity, _shuffled(_digits(entity), key)))
            .when(kind == "card", _card(entity, key))
            .when(kind == "phone", _phone(entity, key))
            .when(kind == "iban", _iban(entity, key))
            .otherwise(_secret(entity, key)))


def _bare(entity: Column, kind: Column) -> Column:
    """What tells an entity apart from others of its kind, whatever its format."""
    return F.concat(kind, F.lit("/"), F.when(kind == "ip6", _ip6_digits(entity))
                    .when(kind.isin("social", "card", "phone"), _digits(entity))
                    .when(kind == "email", F.lower(entity))
                    .when(kind == "iban", F.replace(entity, F.lit(" "), F.lit(""))).otherwise(entity))


def find_entities(docs: DataFrame, text: str = "text") -> DataFrame:
    """The distinct entities of the corpus, in one column ``entity``."""
    return docs.select(F.explode(F.array_distinct(F.regexp_extract_all(
        full_text(text), F.lit(ENTITY), F.lit(0)))).alias("entity")).distinct()


def collisions(found: DataFrame, key: str, longer: int = 0) -> DataFrame:
    """Surrogates that two different entities of ``found`` share, or that equal their entity."""
    entity = F.col("entity")
    pair = lambda old, new: F.struct(old.alias("entity"), new.alias("surrogate"))
    # Names are compared word by word, since each may be mentioned alone.
    names = found.where(_is_name(entity)).select(F.inline(F.transform(
        _name_words(entity, key, longer), lambda w: pair(F.lower(w["word"]), F.lower(w["new"])))))
    others = (found.where(~_is_name(entity)).withColumn("kind", _kind(entity))
              .withColumn("new", surrogate(entity, F.col("kind"), key, longer))
              .select(_bare(entity, F.col("kind")).alias("entity"), _bare(F.col("new"), F.col("kind")).alias("surrogate")))
    met = names.union(others).groupBy("surrogate").agg(F.min("entity").alias("first"), F.max("entity").alias("last"))
    return met.where((F.col("first") != F.col("last")) | (F.col("first") == F.col("surrogate")))


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Put surrogates in the place of all entities in ``text`` and add their number, ``n_entities``.

    Names are found after a form of address; then each of their words is replaced wherever it stands
    in the same text.

    The distinct entities of the corpus are checked first: while two of them share a surrogate, a new
    key and longer names and addresses are tried. Null texts stay null and have no entities; all other
    text stays as it is.
    """
    shared_dir(docs.sparkSession)
    distinct, longer = find_entities(docs, text).checkpoint(), 0
    while not collisions(distinct, f"{key}/{longer}", longer).isEmpty():
        longer += 1
    whole, new_key = F.col(text), f"{key}/{longer}"

    def with_names(entities: Column, known: Column) -> Column:
        """``known``: (word, new) of all names in the text."""
        alone = F.filter(F.transform(known, lambda n: n["word"]), lambda word: ~F.contains(word, F.lit(" ")))
        words = F.array_join(F.array_distinct(alone), "|")
        nobody = F.size(known) == 0
        pattern = F.when(nobody, ENTITY).otherwise(F.concat(
            F.lit(ENTITY + r"|(?<![\p{L}\p{N}])(?:"), words, F.lit(r")(?![\p{L}\p{N}])")))
        new = lambda e: F.coalesce(F.get(F.filter(known, lambda n: n["word"] == e), F.lit(0))["new"],
                                   bind(_kind(e), lambda kind: surrogate(e, kind, new_key, longer)))

        def put(pattern: Column, mentions: Column) -> Column:
            parts = F.zip_with(F.split(whole, pattern), F.transform(mentions, new),
                               lambda gap, e: F.concat(gap, F.coalesce(e, F.lit(""))))
            return F.struct(F.array_join(parts, "").alias("text"), F.size(mentions).alias("n"))
        return bind(pattern, lambda p: bind(
            F.when(nobody, entities).otherwise(F.regexp_extract_all(whole, p, F.lit(0))), lambda m: put(p, m)))

    def replaced(entities: Column) -> Column:
        names = F.array_distinct(F.filter(entities, _is_name))
        known = F.flatten(F.transform(names, lambda e: _person(e, new_key, longer)))
        return F.when(F.size(entities) == 0, F.struct(whole.alias("text"), F.lit(0).alias("n"))).otherwise(
            bind(known, lambda k: with_names(entities, k)))

    found = bind(F.regexp_extract_all(full_text(text), F.lit(ENTITY), F.lit(0)), replaced)
    return docs.withColumn("__found", found).withColumns(
        {text: F.col("__found.text"), "n_entities": F.col("__found.n")}).drop("__found")
