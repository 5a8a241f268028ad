"""Replacement of personal data by surrogates of the same kind and format.

The same entity gets the same surrogate in every document, and different
entities get different ones. Surrogates come from a keyed hash of the entity,
so documents are rewritten where they stand. Only entities whose first
surrogate is taken, by another entity or by one that really occurs in the
texts, are given another try; those few are then joined to their documents.

No entity is written to a work folder: tables hold its keyed hash and its
shape, in which all letters and digits that could tell it are masked.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tabsift.llm.filters import free_name
from tabsift.session import write_and_read
from tabsift.sources.tables import read_table

KEY_SETTING = "spark.tabsift.surrogates.key"

# Given names and surnames by script; a surrogate keeps the gender and script.
GIVEN_NAMES = {
    ("latin", "f"): "Agnes Aisha Alice Alicia Amanda Amelia Amina Amy Ana Andrea Angela Anita Anna Anne Annette Antonia "
    "Barbara Beatriz Birgit Brenda Camille Carmen Carol Caroline Catherine Cecilia Chiara Chloé Christina Christine "
    "Claire Claudia Cynthia Deborah Debra Diana Donna Dorothy Elena Elisabeth Elizabeth Ella Emily Emma Esther Eva "
    "Fatima Francesca Gabriela Giulia Hannah Heather Heidi Helen Helena Ingrid Isabel Isabella Jacqueline Jane Janet "
    "Jennifer Jessica Joan Johanna Josefina Judith Julia Julie Karen Katharina Katherine Kathleen Kelly Kimberly Laura "
    "Lauren Léa Lena Leonie Linda Lisa Lucia Lucy Manon Margaret Maria María Marie Marta Martha Mary Megan Melissa "
    "Michelle Monika Nancy Natalie Nicole Nina Olivia Pamela Patricia Paula Petra Pilar Priya Rachel Rebecca Renate Rosa "
    "Ruth Sabine Samantha Sandra Sara Sarah Sharon Silvia Sofia Sophia Sophie Stephanie Susan Susanne Teresa Theresa "
    "Ursula Valentina Valérie Victoria Virginia Yolanda Yuki Zoe "
    "Aaliyah Adwoa Amaka Ananya Anjali Ayşe Bukola Chioma Deepika Elif Folake Funmilayo Haruka Ifeoma Jing Kavita Khadija "
    "Lakshmi Layla Meera Mei Mariam Minji Nasreen Ngozi Noor Pooja Sakura Seoyeon Sunita Xiu Yetunde Yasmin Zainab Zanele",
    ("latin", "m"): "Aaron Adam Ahmed Alan Albert Alejandro Alessandro Alexander Ali Álvaro Andreas Andrew Anthony Antoine "
    "Antonio Arthur Benjamin Bernd Brandon Brian Bruno Carl Carlos Charles Christian Christopher Daniel David Dennis "
    "Diego Dieter Donald Douglas Edward Emmanuel Enrique Eric Ethan Felix Fernando Francisco Frank François Gary George "
    "Gerald Giovanni Giuseppe Gregory Günter Hans Harold Hassan Heinrich Henri Henry Hiroshi Hugo Ibrahim Jacob Jacques "
    "James Jason Javier Jean Jeffrey Jerry João Joe John Jonathan Jorge José Joseph Joshua Juan Jürgen Justin Karl Keith "
    "Kenneth Kevin Klaus Larry Lars Lorenzo Louis Luca Lucas Luis Lukas Manuel Marco Mark Markus Martin Matteo Matthew "
    "Michael Michel Miguel Mohamed Mohammed Nathan Nicholas Nicolas Noah Oliver Omar Oscar Pablo Patrick Paul Pedro Peter "
    "Philip Philippe Pierre Rafael Rahul Ralf Raymond Ricardo Richard Robert Roger Ronald Ryan Samuel Scott Sebastian "
    "Stefan Stephen Steven Thomas Timothy Tobias Tyler Vincent Walter Werner William Wolfgang Zachary "
    "Abdullah Adebayo Amit Arjun Babatunde Bongani Chidi Chinedu Emeka Haruto Hao Jamal Kelechi Kenji Khalid Kofi Kwame "
    "Mehmet Minjun Mustafa Obinna Olumide Oluwaseun Rajesh Sanjay Sipho Suresh Takeshi Thabo Tunde Vijay Vikram Wei Yusuf",
    ("cyrillic", "f"): "Александра Алина Алла Анастасия Анна Валентина Вера Виктория Галина Дарья Евгения Екатерина Елена "
    "Ирина Ксения Лариса Людмила Марина Мария Надежда Наталья Нина Оксана Ольга Полина Светлана Софья Тамара Татьяна Юлия",
    ("cyrillic", "m"): "Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валерий Василий Виктор Виталий Владимир "
    "Вячеслав Геннадий Георгий Григорий Денис Дмитрий Евгений Иван Игорь Кирилл Константин Леонид Максим Михаил Никита "
    "Николай Олег Павел Пётр Роман Сергей Степан Юрий",
}
# A surrogate's surname has one part of each group, so that clashes stay rare with very many persons.
_MIDDLES = "ал ар ат ем ен ер ик ил ин ис ит ов ок ол он ор ос от ул ун уш ян".split()
SURNAME_PARTS = {
    "latin": [
        "Al Bar Bel Ben Bor Bran Cal Car Cor Dal Dar Del Dor El Fal Far Fen Gar Gil Hal Har Hol Jar Kar Kel Kir Lam Lan "
        "Lor Mal Mar Mel Mor Nor Or Pal Per Quin Ral Ros Sal Sel Tal Tor Val Var Wal Wen Win Yar".split(),
        ["".join(pair) for pair in product("bdglmnrstv", "aeio")],
        "bach berg brook by combe cott dale den field ford gate grave ham hurst king land ley low man mead mere mont more "
        "ner ridge shaw son stead stock stone thorpe ton tree ville ward well wick wood worth".split(),
    ],
    "cyrillic": [
        "Бел Бор Вол Гор Дар Ерм Жар Зар Кал Кар Кол Лар Мал Мар Мор Нов Ор Пав Пол Рог Сав Сал Сев Сок Тар Тим Фед Хар "
        "Чер Юр".split(),
        _MIDDLES, _MIDDLES, "ов ев ин".split(),
    ],
}
# Family names that stand before the given name.
FAMILY_FIRST = "Chen Guo Huang Liu Luo Nguyen Tran Wang Zhang Zhao Zhou Zhu".split()
# After a name, these words make it the name of a place or an organisation.
PLACES = (
    "Abbey Academy Airport Avenue Bay Beach Boulevard Bridge Building Castle Cathedral Center Centre Church City Club "
    "College Company Corporation Council County Creek Democrats District Falls Foundation Gardens Group Harbour Hospital "
    "Hotel Inc Institute Island Islands Library Ltd Mountain Museum Palace Party Plaza Prize River Road School Society "
    "Springs Square Stadium Station Street Theatre Tower Union University Valley Village"
).split()
# Names that are ordinary words too: alone, they name a person only where the words around them say so.
ORDINARY = set(
    "Baker Ball Bell Best Bishop Black Brown Bush Carol Christian Cook Day Fox Frank Grace Grant Gray Green Hall Hill Hope "
    "Jean King Lake Lane Little Long Love Mark Miller Park Power Price Rich Rose Rice Sharp Short Small Stone Strong "
    "Summer Virginia White Winter Wolf Wood Woods Young".split()
)
# Titles that a person's name follows, by the gender that they tell.
TITLES = {
    "f": "Mrs Ms Miss Madam Lady Frau Mme Madame Mlle Mademoiselle Sra Señora Srta Señorita Signora госпожа Госпожа",
    "m": "Mr Mister Sir Herr Monsieur Sr Señor Signor господин Господин", "": "Dr Prof Professor Doctor Doktor",
}
GENDER_OF_TITLE = {title: gender for gender, titles in TITLES.items() for title in titles.split()}
GIVEN = {key: names.split() for key, names in GIVEN_NAMES.items()}
KIND_OF_NAME = {name: key for key, names in GIVEN.items() for name in names}

NAME = r"[^\W\d_a-zß-ÿа-яё][^\W\d_]*(?:[-'’][^\W\d_a-zß-ÿа-яё][^\W\d_]+)*(?<=[^\W\d_]{2})"
TITLE = re.compile(rf"(?:(?:{'|'.join(GENDER_OF_TITLE)})\.? )+")
SHORT_MENTION = re.compile(rf"\b{NAME}")
NO_PLACE = rf"(?![^\W\d_]| (?:{'|'.join(PLACES)})\b)"
NAMED_PLACE = re.compile(rf" (?:{'|'.join(PLACES)})\b")
INSIDE_SENTENCE = re.compile(r"[^\W_A-Z][,;]? $")
# What follows a person that begins a sentence: a mark, or a verb.
ACTS = re.compile(
    r"['’]s\b|[^\w\s]|\s*$| (?:and|can|could|did|does|had|has|is|said|says|was|went|who|will|would|[a-z]+ed)\b"
)

# Country codes, and how many digits follow the common ones. Others have 7 to 12:
# as many as stand there, so that none of the number is left.
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
DIGITS_AFTER = {
    "1": 10, "7": 10, "27": 9, "31": 9, "33": 9, "34": 9, "41": 9, "44": 10, "48": 9, "52": 10, "61": 9, "86": 11, "91": 10,
}
PHONE_FORMS = [
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    *[rf"(?:\+|00){code}(?:[ .-]?\(0\))?(?:[ ().-]{{0,2}}\d){{{n}}}" for code, n in DIGITS_AFTER.items()],
    rf"\+{COUNTRY}(?:[ .-]?\(0\))?(?:[ ()./-]{{0,2}}\d){{7,12}}",
    r"0[1-9](?:[ .-]\d\d){4}", r"\(?0[1-9]\d{1,3}\)?[ -]\d{3,4}[ -]?\d{3,4}", r"0[1-9]\d{8,9}", r"[2-9]\d{9}",
]
# What a phone number keeps: the country code, and the 0 before an area code.
PHONE_HEAD = re.compile(rf"(?:\+|00){COUNTRY}(?:[ .-]?\(0\))?|\(?0")

# What a key keeps: the beginning that tells its issuer.
KEY_HEAD = (
    r"(?:A[KS]IA|AIza|gh[oprsu]_|github_pat_|glpat-|hf_|sk-(?:[a-z]+-)?|[rs]k_(?:live|test)_|xox[abprs]-)"
)
HEADS = {"phone": PHONE_HEAD, "key": re.compile(KEY_HEAD), "account": re.compile("[A-Z]{2}")}

HEX = "[0-9A-Fa-f]{1,4}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?<![A-Za-z0-9])(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{24,}(?![A-Za-z0-9])",
    "key": rf"{KEY_HEAD}(?=[A-Za-z_-]*\d)[A-Za-z0-9_-]{{16,}}(?![A-Za-z0-9])",
    "account": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "address6": rf"(?=[A-Fa-f]*\d)(?<![\w:])(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}})(?![\w:])",
    "address": rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)",
    "phone": rf"(?=[+(\d])(?<![\w+])(?<!\d[.-])(?:{'|'.join(rf'{form}(?!\d)' for form in PHONE_FORMS)})(?![^\W\d])",
    "number": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "taxpayer": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "person": rf"(?=[^\W\d_a-z])\b(?:{TITLE.pattern}{NAME}(?: {NAME})?|(?:{'|'.join([*KIND_OF_NAME, *FAMILY_FIRST])}) "
    rf"(?!(?:{'|'.join(PLACES)})\b){NAME}|(?:(?<=[Nn]ame is )|(?<=Name: )|(?<=[Ss]igned by )){NAME} {NAME}){NO_PLACE}",
}
# No entity begins inside a word; saying so first spares a try of each pattern there.
ENTITY = re.compile(
    rf"(?<![A-Za-z0-9])(?=[\w.+(-])(?:{'|'.join(f'(?P<{kind}>{pattern})' for kind, pattern in PATTERNS.items())})"
)
# Tries after which a surrogate may be longer than its entity.
WIDEN_AFTER = 8


def _phone_head(value: str) -> str:
    found = PHONE_HEAD.match(value)
    return found[0] if found else ""


def _person(value: str) -> tuple[str, str, str]:
    """The title, given name and surname of a person; the first two may be empty."""
    title = TITLE.match(value)
    start = title.end() if title else 0
    given, _, surname = value[start:].rpartition(" ")
    return value[:start], given, surname


def _kind_of_name(given: str, surname: str) -> tuple[str, str]:
    """Script and gender; a given name that is not listed is judged by its end."""
    script = "cyrillic" if re.search("[а-яё]", surname.lower()) else "latin"
    return KIND_OF_NAME.get(given) or (script, "f" if given.endswith(("a", "а", "я")) else "m")


def canonical(kind: str, value: str) -> str:
    """What all spellings of one entity share."""
    if kind == "phone":
        value = value[len(_phone_head(value)) :]
    if kind in ("phone", "number", "taxpayer"):
        return re.sub(r"\D", "", value)
    if kind == "account":
        return value.replace(" ", "")
    if kind == "person":
        return " ".join(_person(value)[1:]).strip().lower()
    return value if kind in ("secret", "key") else value.lower()


def hidden_name(key: bytes, kind: str, value: str) -> str:
    """A keyed hash that stands for an entity, however it is written."""
    return blake2b(f"{kind}\0{canonical(kind, value)}".encode(), key=key, digest_size=16).hexdigest()


def _passes_luhn(digits: str) -> bool:
    """Whether a card number's last digit fits the others."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _account_check(account: str) -> int:
    """The remainder that is 1 for a valid international account number."""
    plain = account.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in plain[4:] + plain[:4])) % 97


def shape(kind: str, value: str) -> str:
    """How an entity is written, and no more: what a surrogate has in common with it.

    Letters and digits are masked, but for country codes, top-level domains,
    titles and issuers. Behind a tab follow, for persons, script, gender and
    whether there is a given name, and for numbers whether check digits fit.
    """
    if kind == "person":
        title, given, surname = _person(value)
        script, gender = _kind_of_name(given, surname)
        if not given:
            gender = GENDER_OF_TITLE[title.split()[0].rstrip(".")] or gender
        return "\t".join([title, script, gender, "given" if given else ""])
    found = HEADS[kind].match(value) if kind in HEADS else None
    head = found[0] if found else ""
    kept = value.rindex(".") if kind == "email" else len(value)
    masked = re.sub(r"\d", "5", value[len(head) : kept])
    masked = re.sub(r"[^\W\d_]", lambda letter: "A" if letter[0].isupper() else "a", masked)
    fits = kind == "number" and _passes_luhn(canonical(kind, value)) or kind == "account" and _account_check(value) == 1
    return f"{head}{masked}{value[kept:]}\t{'fits' if fits else ''}"


def surrogate(key: bytes, kind: str, entity: str, written: str, attempt: int = 0) -> str:
    """The replacement of the entity with this hidden name and shape.

    Letters become letters and digits digits, in the same case and places.
    E-mail addresses keep their top-level domain, phone and account numbers
    their country code, keys their issuer, persons their title; network
    addresses stay valid, and so do check digits.
    """
    # Characters are replaced from the last to the first, so that different
    # ways to write a number draw the same digits.
    seed = f"{kind}\0{entity}\0{attempt}".encode()
    stream = b"".join(
        blake2b(seed, key=key, salt=k.to_bytes(8, "little")).digest() for k in range(len(written) // 64 + 1)
    )
    if kind == "person":
        title, script, gender, given = written.split("\t")
        names, draws = GIVEN[script, gender], iter(stream[1:])
        surnames = [
            "".join(part[next(draws) % len(part)] for part in SURNAME_PARTS[script])
            + ("а" if (script, gender) == ("cyrillic", "f") else "")
            for _ in range(1 + min(attempt // 2, 8))
        ]
        return f"{title}{names[stream[0] % len(names)] + ' ' if given else ''}{'-'.join(surnames)}"
    if kind == "address":
        return ".".join(str(1 + b % 254) for b in stream[:4])
    value, fits = written.split("\t")
    found = HEADS[kind].match(value) if kind in HEADS else None
    head = found[0] if found else ""
    kept = value.rindex(".") if kind == "email" else len(value)
    letters = "abcdef" if kind in ("secret", "address6") else "abcdefghijklmnopqrstuvwxyz"
    made = []
    draws = iter(stream)
    for char in reversed(value[len(head) : kept]):
        if char == "5":
            made.append(str(next(draws) % 10))
        elif char in "aA":
            letter = letters[next(draws) % len(letters)]
            made.append(letter.upper() if char == "A" else letter)
        else:
            made.append(char)
    text = head + "".join(reversed(made)) + value[kept:]
    if fits and kind == "number":
        stem = text[:-1]
        digits = re.sub(r"\D", "", stem)
        text = stem + next(d for d in "0123456789" if _passes_luhn(digits + d))
    elif fits:
        text = f"{head}{98 - _account_check(f'{head}00{text[4:]}'):02}{text[4:]}"
    if attempt >= WIDEN_AFTER and kind in ("email", "secret"):
        text = "abcdef"[stream[-1] % 6] * (attempt - WIDEN_AFTER + 1) + text
    return text


def _names_a_person(mention: re.Match) -> bool:
    """Whether a part of a name that stands alone means the person: not in "Green Party" or "Green tea"."""
    text, start, end = mention.string, mention.start(), mention.end()
    after = text[end : end + 40]
    if NAMED_PLACE.match(after):
        return False
    if mention[0] not in ORDINARY or ACTS.match(after):
        return True
    return bool(INSIDE_SENTENCE.search(text[max(start - 3, 0) : start])) and not after[1:2].isupper()


def rewrite(text: str | None, key: bytes, attempts: dict[tuple[str, str], int]) -> tuple[str | None, int]:
    """The text with all its entities replaced, and the number of replacements.

    A part of a person's name that stands alone, or after a title, becomes the
    same part of that person's surrogate.
    """
    found = [(m, m.lastgroup, m[0]) for m in ENTITY.finditer(text or "")]
    made = []
    for _, kind, value in found:
        entity = hidden_name(key, kind, value)
        made.append(surrogate(key, kind, entity, shape(kind, value), attempts.get((kind, entity), 0)))
    people = [(k, *_person(value)) for k, (_, kind, value) in enumerate(found) if kind == "person"]
    parts: dict[str | tuple[str, str], str] = {}
    for k, _, given, surname in people:
        if given:
            _, new_given, new_surname = _person(made[k])
            parts.setdefault(surname, new_surname)
            parts.setdefault((_kind_of_name(given, surname)[1], surname), new_surname)
            parts.setdefault(given, new_given)
    for k, title, given, surname in people:
        if not given:
            gender = GENDER_OF_TITLE[title.split()[0].rstrip(".")]
            new = parts.get((gender, surname)) or parts.setdefault(surname, _person(made[k])[2])
            made[k] = title + new

    pieces, at, mentions = [], 0, 0

    def shorten(match: re.Match) -> str:
        nonlocal mentions
        if match[0] not in parts or not _names_a_person(match):
            return match[0]
        mentions += 1
        return parts[match[0]]

    for (match, _, _), new in zip([*found, (None, "", "")], [*made, ""]):
        between = (text or "")[at : match.start() if match else None]
        pieces += [SHORT_MENTION.sub(shorten, between) if parts else between, new]
        at = match.end() if match else at
    return "".join(pieces) if text else text, len(found) + mentions


def _entities(key: bytes) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (at, kind := match.lastgroup, hidden_name(key, kind, match[0]), shape(kind, match[0]))
                for at, text in enumerate(batch.column("text"))
                for match in ENTITY.finditer(text.as_py() or "")
            ]
            at, *columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(at, pa.int64()))]
                + [pa.array(column, pa.string()) for column in columns],
                names=["id", "kind", "entity", "shape"],
            )

    return find


def _further_tries(found: DataFrame, key: bytes) -> DataFrame:
    """Entities that cannot have their first surrogate: ``kind, entity, attempt``.

    Of entities with the same surrogate the most frequent one keeps it, so a
    name that is in very many documents hardly ever has to be joined to them.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [
                hidden_name(key, r["kind"], surrogate(key, r["kind"], r["entity"], r["shape"], r["attempt"]))
                for r in batch.to_pylist()
            ]
            yield batch.append_column("made", pa.array(made, pa.string()))

    schema = "kind string, entity string, shape string, rarity long, attempt int, made string"
    real = write_and_read(
        found.groupBy("kind", "entity").agg(F.min("shape").alias("shape"), (-F.count("*")).alias("rarity")), "entities"
    )
    drawn = real.withColumn("attempt", F.lit(0)).mapInArrow(draw, schema)
    while True:
        drawn = write_and_read(drawn, "surrogates")
        first = drawn.groupBy("kind", "made").agg(
            F.min(F.struct("attempt", "rarity", "entity")).alias("first"), F.count("*").alias("sharing")
        )
        taken = first.join(
            real.select("kind", F.col("entity").alias("made"), F.lit(True).alias("occurs")),
            ["kind", "made"], "left",
        ).where("sharing > 1 or occurs")
        clashes = write_and_read(
            drawn.join(taken, ["kind", "made"]).where("occurs or entity <> first.entity")
            .select("kind", "entity", "shape", "rarity", (F.col("attempt") + 1).cast("int").alias("attempt")),
            "clashes",
        )
        if clashes.isEmpty():
            return drawn.where("attempt > 0").select("kind", "entity", "attempt")
        settled = drawn.join(clashes, ["kind", "entity"], "left_anti").select(drawn.columns)
        drawn = settled.union(clashes.mapInArrow(draw, schema))


def replace_personal_data(
    docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text",
    count_as: str | None = None,
) -> DataFrame:
    """The documents with personal data replaced, in the same columns and rows.

    Replaced are e-mail and network addresses, phone, card, account and
    taxpayer numbers, hexadecimal secrets, keys of well-known issuers, and
    persons named by a title, by a listed given name and a surname, or after
    words like "name is", with later mentions of either name. Names of places
    and organisations such as "Victoria Station" stay. ``key`` decides the surrogates: the same key gives the same
    ones. With ``count_as`` the number of replaced entities is added under
    that name. Null and empty texts stay as they are; all other columns are
    passed through.
    """
    hidden = blake2b(key.encode()).digest()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = write_and_read(
        texts.mapInArrow(_entities(hidden), f"id {kind}, kind string, entity string, shape string"), "found"
    )
    again = _further_tries(found, hidden)

    tries = free_name(docs, "tries")
    if again.isEmpty():
        none = F.lit(None).cast("array<struct<kind:string,entity:string,attempt:int>>")
        joined = docs.withColumn(tries, none)
    else:
        of_document = (
            found.select("id", "kind", "entity").distinct().join(again, ["kind", "entity"])
            .groupBy(F.col("id").alias("tried_id"))
            .agg(F.collect_list(F.struct("kind", "entity", "attempt")).alias(tries))
        ).hint("shuffle_hash")
        joined = docs.join(of_document, docs[id_col].eqNullSafe(of_document["tried_id"]), "left").select(
            *[docs[name] for name in docs.columns], tries
        )
    schema = StructType(docs.schema.fields + ([StructField(count_as, LongType())] if count_as else []))
    return joined.mapInArrow(_rewriter(hidden, text_col, tries, count_as), schema)


def _rewriter(key: bytes, text_col: str, tries_col: str, count_as: str | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tries = batch.column(tries_col).to_pylist()
            attempts = [{(t["kind"], t["entity"]): t["attempt"] for t in row or []} for row in tries]
            done = [
                rewrite(text.as_py(), key, known)
                for text, known in zip(batch.column(text_col), attempts)
            ]
            names = [name for name in batch.schema.names if name != tries_col]
            columns = [
                pa.array([text for text, _ in done], pa.string()) if name == text_col else batch.column(name)
                for name in names
            ]
            if count_as:
                names.append(count_as)
                columns.append(pa.array([n for _, n in done], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def session_key(spark: SparkSession) -> str:
    """The key in ``spark.tabsift.surrogates.key``, else a new random one."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table with personal data replaced.

    Set ``spark.tabsift.surrogates.key`` to keep surrogates from run to run.
    """
    return replace_personal_data(
        read_table(spark, tables_dir, "documents"), session_key(spark), count_as="n_replaced"
    )
