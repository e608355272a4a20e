"""Replace personal data by surrogates of the same kind.

Found are e-mail and IPv4 addresses, telephone and card numbers, access tokens of
hexadecimal digits, and names (a known given name or a title before a capitalised
word). Callers can add a table of given names to the known ones. Several given names
before a surname become one. A surrogate is derived from the value by a keyed hash, so the
same value gets the same surrogate in every document and nobody without the key can tell which.

Surrogates keep the kind and form: digits stay digits in the same grouping, a card
number stays valid or invalid by its check digit, a given name keeps its gender, and
a name its script. A surname gets the same surrogate after a title as after a given
name. E-mail addresses end in example.com, IPv4 addresses lie in 10.0.0.0/8.

All distinct values are checked together: where two of a kind would get the same
surrogate, or a surrogate equals a real value, all but one are hashed anew until no
two are alike. Surnames are told apart first, each as one value for all names with it.
With each attempt a name gets longer, so there is always room.

A null text stays null, an empty one empty. All columns but text are kept as they are.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.staging import staged

#: Given names by gender and script that surrogates are taken from.
GIVEN_NAMES = {
    ("female", "latin"): "Alice Anna Carmen Charlotte Claire Elena Emily Hannah Julia Laura Lucía Maria Marie Sarah Sofia Sophie".split(),
    ("male", "latin"): "Antonio Carlos Daniel David Emil Felix Henri James Javier John Louis Lukas Michael Paul Peter Thomas".split(),
    ("female", "cyrillic"): "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    ("male", "cyrillic"): "Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей".split(),
}
#: Further given names that are looked for.
MORE_NAMES = {
    ("female", "latin"): (
        "Amanda Amélie Ana Andrea Angela Barbara Beatriz Birgit Brigitte Camille Catherine Christina Christine Claudia Cristina"
        " Deborah Elizabeth Emma Eva Francesca Giulia Hélène Ingrid Isabel Isabelle Jennifer Jessica Karen Katharina Katherine"
        " Laia Lena Linda Lisa Margaret Marta Martina Mary Monika Nancy Nathalie Nicole Olivia Patricia Petra Pilar Rebecca Sabine"
        " Sandra Sara Silvia Stephanie Susan Susanne Teresa Ursula Valérie"
    ).split(),
    ("male", "latin"): (
        "Alejandro Alexander Andreas Andrew Anthony Antoine Benjamin Bernd Brian Charles Christian Christopher Diego Edward Enrique"
        " Eric Fernando Francisco François Frédéric George Giovanni Guillaume Hans Jean Jonas Jorge Joseph José Joshua Juan Jürgen"
        " Kevin Klaus Leon Luis Manuel Marco Markus Martin Matthew Maximilian Miguel Nicolas Olivier Pablo Patrick Pedro Philippe"
        " Pierre Rafael Richard Robert Stefan Stephen Steven Timothy Tobias William Wolfgang"
    ).split(),
    ("female", "cyrillic"): "Александра Анастасия Валентина Вера Галина Дарья Екатерина Людмила Марина Нина Оксана Юлия".split(),
    ("male", "cyrillic"): "Александр Антон Борис Василий Виктор Владимир Григорий Денис Евгений Игорь Максим Юрий".split(),
}
TITLES = "Mr Mrs Ms Miss Dr Herr Frau Monsieur Madame Mme Señor Señora".split()
#: Syllables that surnames are made of.
SYLLABLES = {
    "latin": "bar den fel gar hol kem lan mar nor pel ras sol tam ven wil zor".split(),
    "cyrillic": "бар вел гор дар зим кол лан мор нев пол рас сол тар уль фед яро".split(),
}

EMAIL = r"[^\s@,;:|<>()\"]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
TOKEN = r"(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])"
ADDRESS = r"(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
PHONE = (
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
    r"|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)"
)
CARD = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\w)"
#: One word, also with a hyphen, an apostrophe or capitals inside.
SURNAME = r"(?:\p{Lu}['\u2019])?\p{Lu}\p{Ll}+(?:-?\p{Lu}\p{Ll}+)*(?!\p{L})"
KNOWN_NAMES = {kind: [*names, *MORE_NAMES[kind]] for kind, names in GIVEN_NAMES.items()}


def any_of(words: Iterable[str]) -> str:
    """A pattern for these words that branches letter by letter, so that long lists cost little."""
    tree: dict = {}
    for word in words:
        at = tree
        for letter in word:
            at = at.setdefault(letter, {})
        at[""] = {}

    def pattern(at: dict) -> str:
        branches = [re.escape(letter) + pattern(below) for letter, below in at.items() if letter]
        return f"(?:{'|'.join(branches)}){'?' if '' in at else ''}" if branches else ""

    return pattern(tree)


def personal_data(known: dict[tuple[str, str], list[str]]) -> str:
    """The pattern of all personal data, with these given names."""
    given = any_of(name for names in known.values() for name in names)
    # A title before a full name stays outside it, so that the surname is the last word.
    title = rf"(?:{'|'.join(TITLES)})\.?(?! {given} \p{{Lu}})"
    name = rf"(?=\p{{Lu}})(?:{given}(?: {given})*|{title}) {SURNAME}"
    # Values start where no letter or digit stands before them; cheap tests come first.
    return rf"(?<![\p{{L}}\p{{N}}])(?:(?=[0-9a-fA-F+(])(?:{TOKEN}|{ADDRESS}|{PHONE}|{CARD})|{name}|{EMAIL})"


def known_names(table: DataFrame | None) -> dict[tuple[str, str], list[str]]:
    """``KNOWN_NAMES`` and those of (name, gender, script); a name is one word."""
    known = {kind: list(names) for kind, names in KNOWN_NAMES.items()}
    for name, gender, script in table.select("name", "gender", "script").distinct().collect() if table is not None else []:
        if (gender, script) not in known or not name or re.search(r"\s", name):
            raise ValueError(f"not one word with a gender and script of {sorted(known)}: {name!r}, {gender}, {script}")
        known[gender, script].append(name)
    return known


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def kind_of(value: Column) -> Column:
    return (
        F.when(value.contains("@"), "email")
        .when(value.rlike(f"^(?:{TOKEN})$"), "token")
        .when(value.rlike(r"^\p{L}"), "name")
        .when(value.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), "address")
        .when(value.rlike(f"^(?:{CARD})$"), "card")
        .otherwise("phone")
    )


def plain_form(kind: Column, value: Column) -> Column:
    """What all ways of writing a value have in common."""
    return (
        F.when(kind.isin("card", "phone"), F.regexp_replace(value, r"\D", ""))
        .when(kind == "name", F.regexp_replace(value, r"\.", ""))
        .otherwise(F.lower(value))
    )


def _number(digest: Column, i: Column | int, below: int) -> Column:
    """The ith number from a digest of 128 hexadecimal digits."""
    at = (F.lit(i) % 41 if isinstance(i, int) else i % 41) * 3 + 1
    return (F.conv(F.substring(digest, at, F.lit(3)), 16, 10).cast("int") % below).cast("int")


def _digits(digest: Column, count: Column) -> Column:
    return F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: _number(digest, i, 10).cast("string")), "")


def _pick(words: list[str], digest: Column, i: Column | int) -> Column:
    return F.element_at(F.array(*map(F.lit, words)), _number(digest, i, len(words)) + 1)


def _card(plain: Column, digest: Column) -> Column:
    body = _digits(digest, F.length(plain) - 1)
    last = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)), lambda i: F.concat(body, i.cast("string"))),
        lambda whole: F.call_function("luhn_check", whole) == F.call_function("luhn_check", plain),
    )
    return last[0]


def _last_name(plain: Column) -> Column:
    return F.split_part(plain, F.lit(" "), F.lit(-1))


def _surname(plain: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a surname, in the surname's script."""

    def made(digest: Column) -> Column:
        def syllables(script: str) -> Column:
            places = F.sequence(F.lit(0), attempt + 3)
            return F.initcap(F.array_join(F.transform(places, lambda i: _pick(SYLLABLES[script], digest, i)), ""))

        return F.when(plain.rlike(r"^\p{IsCyrillic}"), syllables("cyrillic")).otherwise(syllables("latin"))

    again = F.when(attempt > 0, attempt.cast("string"))
    return _let(F.sha2(F.concat_ws("|", F.lit(key), F.lit("surname"), plain, again), 512), made)


def _name(plain: Column, digest: Column, attempt: Column, surname: Column, known: dict[tuple[str, str], list[str]]) -> Column:
    """A title stays; a given name becomes one of its gender and script, or several where one was taken."""
    given = F.split_part(plain, F.lit(" "), F.lit(1))
    first = given
    for kind, names in GIVEN_NAMES.items():
        several = F.transform(F.sequence(F.lit(1), attempt + 1), lambda i: _pick(names, digest, i))
        first = F.when(given.isin(known[kind]), F.array_join(several, "-")).otherwise(first)
    return F.concat_ws(" ", first, surname)


def stand_in(kind: Column, plain: Column, attempt: Column, surname_attempt: Column, key: str, known: dict[tuple[str, str], list[str]]) -> Column:
    """The surrogate of a value's plain form; ``surname_attempt`` matters for names only."""

    def made(digest: Column) -> Column:
        letters = F.array_join(
            F.transform(F.sequence(F.lit(1), F.lit(8)), lambda i: F.char(_number(digest, i + 20, 26) + 97)), ""
        )
        surname = _surname(_last_name(plain), surname_attempt, key)
        return (
            F.when(kind == "email", F.concat(letters, F.lit("."), _digits(digest, F.lit(3)), F.lit("@example.com")))
            .when(
                kind == "token",
                F.array_join(
                    F.transform(F.sequence(F.lit(1), F.length(plain)), lambda i: F.lower(F.hex(_number(digest, i, 16)))), ""
                ),
            )
            .when(kind == "address", F.concat_ws(".", F.lit("10"), *[_number(digest, i, 254) + 1 for i in range(3)]))
            .when(kind == "card", _card(plain, digest))
            .when(kind == "phone", F.concat(F.substring(plain, 1, 1), _digits(digest, F.length(plain) - 1)))
            .otherwise(_name(plain, digest, attempt, surname, known))
        )

    return _let(F.sha2(F.concat_ws("|", F.lit(key), kind, plain, attempt.cast("string")), 512), made)


def written_like(kind: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate's plain form in the writing of the value it replaces."""
    letters = F.split(value, "")
    regrouped = F.array_join(
        F.transform(
            letters,
            lambda c, i: F.when(
                c.rlike(r"\d"),
                F.substring(surrogate, F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"\D", "")), F.lit(1)),
            ).otherwise(c),
        ),
        "",
    )
    dotted = F.regexp_replace(surrogate, "^([^ ]+) ", "$1. ")
    return (
        F.when(kind.isin("card", "phone"), regrouped)
        .when((kind == "token") & (F.upper(value) == value), F.upper(surrogate))
        .when((kind == "name") & value.contains("."), dotted)
        .otherwise(surrogate)
    )


def _told_apart(values: DataFrame, surrogate: Column) -> DataFrame:
    """The values of (kind, plain, ...) with the attempt at which all surrogates are distinct.

    ``surrogate`` is made from the columns of ``values`` and ``attempt``.
    """
    current = staged(values.withColumn("attempt", F.lit(0)).withColumn("surrogate", surrogate), "surrogates")
    while True:
        real = current.select("kind", F.col("plain").alias("surrogate"), F.lit(True).alias("real"))
        alike = (
            current.select("kind", "surrogate", "plain", F.lit(False).alias("real"))
            .unionByName(real.withColumn("plain", F.lit(None).cast("string")))
            .groupBy("kind", "surrogate")
            .agg(F.min("plain").alias("keeps"), F.count("plain").alias("n"), F.max("real").alias("real"))
            .where("n > 1 OR (n = 1 AND real)")
        )
        alike = staged(alike, "surrogate-clashes")
        if alike.isEmpty():
            return current.drop("surrogate")
        again = F.col("n").isNotNull() & (F.col("real") | (F.col("plain") != F.col("keeps")))
        attempt = F.col("attempt") + F.when(again, 1).otherwise(0)
        current = staged(
            current.join(alike, ["kind", "surrogate"], "left")
            .select(*values.columns, attempt.alias("attempt"))
            .withColumn("surrogate", surrogate),
            "surrogates",
        )


def repeated_attempts(values: DataFrame, key: str, known: dict[tuple[str, str], list[str]] = KNOWN_NAMES) -> DataFrame:
    """The values of (kind, plain) that need another hash to stay distinct.

    ``attempt`` is the number of the value's own hash, ``surname_attempt`` that of its surname's.
    """
    surnames = values.where("kind = 'name'").select(F.lit("surname").alias("kind"), _last_name(F.col("plain")).alias("plain")).distinct()
    settled = _told_apart(surnames, _surname(F.col("plain"), F.col("attempt"), key)).where("attempt > 0")
    settled = settled.select(F.col("plain").alias("surname"), F.col("attempt").alias("surname_attempt"))
    surname = F.when(F.col("kind") == "name", _last_name(F.col("plain")))
    whole = (
        values.withColumn("surname", surname).join(settled, "surname", "left")
        .select("kind", "plain", F.coalesce("surname_attempt", F.lit(0)).alias("surname_attempt"))
    )
    made = stand_in(*map(F.col, ["kind", "plain", "attempt", "surname_attempt"]), key, known)
    return _told_apart(whole, made).where("attempt > 0 OR surname_attempt > 0")


def with_surrogates(docs: DataFrame, key: str, given_names: DataFrame | None = None) -> DataFrame:
    """Replace the personal data in ``text``; adds n_replaced and kinds.

    ``key`` is the secret that surrogates depend on. ``given_names`` has more given names to
    look for: name, gender (female or male) and script (latin or cyrillic).
    """
    known = known_names(given_names)
    personal = personal_data(known)
    values = F.regexp_extract_all("text", F.lit(personal), F.lit(0))
    mentions = staged(
        docs.select("doc_id", F.explode(F.array_distinct(values)).alias("value"))
        .withColumn("kind", kind_of(F.col("value")))
        .withColumn("plain", plain_form(F.col("kind"), F.col("value"))),
        "personal-data",
    )
    again = repeated_attempts(mentions.select("kind", "plain").distinct(), key, known)
    # Only documents with a value that was hashed anew have an entry here.
    per_document = staged(
        mentions.join(again, ["kind", "plain"])
        .groupBy(F.col("doc_id").alias("_of"))
        .agg(F.map_from_entries(F.collect_set(F.struct("value", F.struct("attempt", "surname_attempt")))).alias("_again")),
        "surrogate-attempts",
    )

    def replaced(value: Column) -> Column:
        again = F.try_element_at("_again", value)
        attempts = [F.coalesce(again[x], F.lit(0)) for x in ("attempt", "surname_attempt")]
        return _let(
            kind_of(value),
            lambda kind: written_like(kind, value, stand_in(kind, plain_form(kind, value), *attempts, key, known)),
        )

    between = F.split("text", personal, -1)
    parts = F.zip_with(between, F.transform("_values", replaced), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return (
        docs.join(per_document, docs.doc_id.eqNullSafe(F.col("_of")), "left")
        .withColumn("_values", values)
        .select(
            *[
                F.when(F.size("_values") > 0, F.array_join(parts, "")).otherwise(F.col("text")).alias("text")
                if c == "text" else docs[c]
                for c in docs.columns
            ],
            F.greatest(F.size("_values"), F.lit(0)).alias("n_replaced"),
            F.array_sort(F.array_distinct(F.transform("_values", kind_of))).alias("kinds"),
        )
    )


def documents_with_surrogates(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with surrogates for personal data.

    The key is the setting ``hearth.surrogate.key``. Where it is unset, each call takes a
    random one, so surrogates can't be traced but differ from call to call.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return with_surrogates(docs, spark.conf.get("hearth.surrogate.key", None) or secrets.token_hex(16))
