"""Replacing personal data with made-up data of the same kind.

Detected values get a surrogate that a secret key decides: the same value has the same one
everywhere, so texts still speak of the same persons and accounts. Names get theirs word by word, so a family name
alone still means the same person. A surrogate keeps the format: digits stay digits, letters
stay letters of their script and case, addresses and check digits stay valid, and names keep their gender. All distinct values
are checked together: where two of them would get one surrogate, or a surrogate is somebody's real value,
the later one draws again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.storage import stored

# The first kind that matches at a place is taken.
KINDS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}",
    "secret": r"\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk-[A-Za-z0-9_-]{20,}|[0-9a-f]{32,128})\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "card": r"(?<![\d-])(?!(?:19|20)\d\d[ -])\d(?:[ -]?\d){12,18}(?![\d-]*\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]*\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?)\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)"
    # Without brackets or +: digits in groups, of which grouped_phone() decides.
    r"|(?<![\w+])(?<!\d[.,:/-])(?:(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}|(?=\d+[ .-]\d|0\d+ ?/ ?\d)\d(?:(?:[ .-]| ?/ ?)?\d){6,11})(?!\d|[.,:/-]\d)",
}
FOUND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in KINDS.items()))
DATE = re.compile(r"(?:1\d|20)\d\d([ ./-])[01]?\d\1[0-3]?\d(?!\d)|[0-3]?\d([ ./-])[0-3]?\d\2(?:1\d|20)\d\d(?!\d)")
YEAR = re.compile(r"(?:19|20)\d\d")
# Titles by the gender they tell, n for none.
TITLES = {
    "f": r"Mrs|Ms|Miss|Mme|Mlle|Madame|Mademoiselle|Frau|Sra|Srta|Señora|Señorita|[Гг]оспож(?:а|и|е|у|ой)|[Гг]-ж[аеиу]",
    "m": r"Mr|Mister|Sir|Monsieur|M(?=\. )|Herrn?|Sr|Señor|[Гг]осподин(?:а|у|ом|е)?|[Гг]-на?|[Гг]-ну",
    "n": r"Dr|Doctor|Dra|Prof|Professor|[Дд]-ра?|[Дд]октор(?:а|у|ом)?|[Пп]роф|[Пп]рофессор(?:а|у|ом)?",
}
TITLE = "|".join(TITLES.values())
GENDER = {gender: re.compile(rf"(?:{titles})\b") for gender, titles in TITLES.items()}
# One to three capitalised words or initials after one or more titles, with particles such as "van" between them.
_CAPITAL = r"[^\W\d_a-zß-öø-ÿа-џ]"
_WORD = rf"{_CAPITAL}(?:['’]{_CAPITAL})?[^\W\d_]+(?:-{_CAPITAL}[^\W\d_]+)*"
_PARTICLES = r"(?:(?:van|von|de|der|den|del|della|di|da|du|la|le|dos|bin|al|el|ter|zu) )*"
_COMMON = r"(?!(?:The|This|That|He|She|It|We|They|You|In|On|At|And|But|If|Der|Die|Das|Er|Sie|Es|Le|La|Les|Il|Elle|El|Los|Las|Он|Она|Они|Мы|Это)\b)"
NAME = re.compile(
    rf"(?P<titles>(?:(?:{TITLE})\b(?:\.\s?|\s))+)(?!(?:{TITLE})\b)"
    rf"(?P<name>(?:{_CAPITAL}\. ?)*{_PARTICLES}{_COMMON}{_WORD}(?: (?:{_CAPITAL}\. )*{_PARTICLES}{_COMMON}{_WORD}){{0,2}})"
)
NAME_WORD = re.compile(_WORD)
# What every value or title has near its start; the patterns are tried only there.
ANCHOR = re.compile(rf"[\d@]|\b(?:(?:{TITLE})\b|gh[pousr]_|sk-|AKIA)")
SPACE = re.compile(r"\s")
SAME_FORMAT = 5  # attempts after which surrogates may leave a value's format
REACH = 48  # characters after an anchor that a value with spaces may take up

# Given names by script and gender; family names are made of syllables.
GIVEN = {
    ("latin", "f"): "Ada Clara Emma Greta Ida Julia Laura Maria Nora Paula Rosa Sofia".split(),
    ("latin", "n"): "Alex Kim Robin Sascha Toni Andrea Charlie Jessie Noel Jamie Morgan Taylor".split(),
    ("latin", "m"): "Adam Bruno Carl David Emil Felix Hugo Jonas Leon Martin Oscar Paul".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
    ("cyrillic", "n"): "Саша Женя Валя Слава Шура Тоня Миша Паша".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Иван Максим Олег Павел Юрий".split(),
}
SYLLABLES = {"latin": "bar del fen gor hal kin lor mar nel ros tal ven".split(), "cyrillic": "бар вел гор дан кор лев мир нов рос тал".split()}


class _Draw:
    """An endless row of numbers that key, kind, value and attempt decide."""

    def __init__(self, key: bytes, *parts: str):
        self.key, self.seed, self.used, self.pool = key, "\0".join(parts).encode(), 0, 0

    def below(self, n: int) -> int:
        if self.used % 8 == 0:
            block = blake2b(self.seed + str(self.used).encode(), key=self.key, digest_size=64).digest()
            self.pool = int.from_bytes(block)
        self.used += 1
        self.pool, out = divmod(self.pool, 1 << 64)
        return out % n


def _recast(value: str, draw: _Draw, hexadecimal: bool = False) -> str:
    """Other digits for digits and other letters, of the same case and script, for letters."""
    out = []
    for c in value:
        if hexadecimal and c in "0123456789abcdef":
            out.append("0123456789abcdef"[draw.below(16)])
        elif "0" <= c <= "9":
            out.append(str(draw.below(10)))
        elif c.isalpha():
            letters = "абвгдежзиклмнопрстуфхцчшэюя" if "Ѐ" <= c <= "ӿ" else "abcdefghijklmnopqrstuvwxyz"
            made = letters[draw.below(len(letters))]
            out.append(made.upper() if c.isupper() else made)
        else:
            out.append(c)
    return "".join(out)


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10


def _name(value: str, draw: _Draw, role: str, attempt: int) -> str:
    """Another given name of gender ``role``, or for s another family name."""
    script = "cyrillic" if re.search("[Ѐ-ӿ]", value) else "latin"
    parts, n = (SYLLABLES[script], 3 + attempt) if role == "s" else (GIVEN[script, role], 1 + attempt)
    return "".join(parts[draw.below(len(parts))] for _ in range(n)).lower()


def name_words(kind: str, value: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and lower-case value of each word of a found name, whose kind has a role for each."""
    roles = kind.partition(":")[2]
    return [(m.start(), m.end(), f"word:{role}", m[0].lower()) for m, role in zip(NAME_WORD.finditer(value), roles, strict=True)]


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of a value; ``kind`` is one of KINDS, or of name_words() for a word of a name.

    It has the value's format at first. A corpus may hold every value of a short format, so after SAME_FORMAT attempts
    addresses take any numbers, and all else grows by a character an attempt.
    """
    draw, wider = _Draw(key, kind, value, str(attempt)), max(0, attempt - SAME_FORMAT)
    if kind.startswith("word:"):
        return _name(value, draw, kind[-1], attempt)
    if kind == "email":
        local, _, host = value.partition("@")
        # Under a reserved domain, so that no surrogate is somebody's address.
        return f"{_recast(local + 'x' * wider, draw)}@{_recast(host.partition('.')[0], draw)}.example.com"
    valid_card = kind == "card" and _luhn(re.sub(r"\D", "", value)) == 0
    if kind != "ip":
        value += "0" * wider
    if kind == "secret":
        fixed = re.match(r"AKIA|gh[pousr]_|sk-|", value)[0]
        return fixed + _recast(value[len(fixed):], draw, hexadecimal=not fixed)
    if kind == "ip":
        low = {1: 1, 2: 10, 3: 100} if not wider else {1: 1, 2: 1, 3: 1}
        high = {1: 9, 2: 99, 3: 254} if not wider else {1: 254, 2: 254, 3: 254}
        return ".".join(str(low[len(p)] + draw.below(high[len(p)] - low[len(p)] + 1)) for p in value.split("."))
    if kind == "iban":
        return value[:2] + _recast(value[2:], draw)
    made = _recast(value, draw)
    if kind == "phone" and value[0].isdigit():
        zeros = re.match("0*", value)[0]
        while not grouped_phone(made := zeros + made[len(zeros):]):
            made = _recast(value, draw)
    if kind == "phone" and value[0] == "+":
        code = re.match(r"\+\d{1,3}", value)[0] if re.match(r"\+\d{1,3}\D", value) else value[:2]
        made = code + made[len(code):]
    if valid_card:
        rest = made[:-1]
        made = next(rest + str(d) for d in range(10) if _luhn(re.sub(r"\D", "", rest + str(d))) == 0)
    return made


def grouped_phone(value: str) -> bool:
    """Whether 7 to 12 digits in groups can be a phone number: no date, range, list, decimal or long number."""
    groups, marks = re.findall(r"\d+", value), set(re.sub(r"\d", "", value))
    sizes, numbers = [len(g) for g in groups], [int(g) for g in groups]
    if DATE.match(value) or YEAR.fullmatch(groups[0]) or "/" in marks and value[0] != "0":
        return False
    if marks == {"."} and (len(groups) == 2 or min(sizes) == 1):
        return False  # a decimal or a version
    if value[0] == "0":
        return sizes[0] > 1 or len(groups) > 2
    if max(sizes) <= 2:
        return len(groups) in (4, 5) and min(sizes) == 2 and numbers != sorted(numbers)
    if set(sizes[1:]) == {3} and sizes[0] <= 3 and marks in ({" "}, {"."}):
        return marks == {" "} and sizes == [3, 3, 3] and groups[-1] != "000"  # else thousands
    if len(groups) == 2 and marks == {"-"}:
        low, high = numbers
        span = low < high and (sizes[0] == sizes[1] or low % 50 == high % 50 == 0)
        return not span and sizes != [5, 4]  # a postal code
    return not (len(groups) == 2 and YEAR.fullmatch(groups[1]))


def find(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, kind and value of everything personal in a text.

    A name is found after a title, and then wherever its words stand in the text. Its kind is name: and the role of each
    word: s for a family name, else the gender of a given name, f, m or n for unknown.
    """
    found, roles = list(_find(text)), {}
    for _, _, kind, value in found:
        if kind.startswith("name:"):
            *given, family = (w.lower() for w in NAME_WORD.findall(value))
            roles[family] = "s"
            for word in given:
                if roles.get(word, "n") == "n":
                    roles[word] = kind[-1]
    if not roles:
        yield from found
        return
    # Words as they are written after a title, or all in capitals.
    forms = {w for _, _, kind, value in found if kind.startswith("name:") for w in NAME_WORD.findall(value)}
    word = "|".join(map(re.escape, sorted(forms | {w.upper() for w in forms if w.upper().lower() == w.lower()}, key=lambda w: (-len(w), w))))
    mention = re.compile(rf"(?<!\w)(?:{word})(?: (?:{word}))*(?!\w)")
    named = lambda value: "name:" + "".join(roles[w.lower()] for w in NAME_WORD.findall(value))
    at = 0
    for start, end, kind, value in [*found, (len(text), len(text), "", "")]:
        for m in mention.finditer(text, at, start):
            yield m.start(), m.end(), named(m[0]), m[0]
        if kind:
            yield start, end, named(value) if kind.startswith("name:") else kind, value
        at = end


def _find(text: str) -> Iterator[tuple[int, int, str, str]]:
    """What patterns find; names only after a title, with the gender that it tells."""
    at = 0
    while anchor := ANCHOR.search(text, at):
        near = anchor.start()
        if text[near].isalpha() and (m := NAME.match(text, near)):
            gender = next((g for g in "fm" if GENDER[g].search(m["titles"])), "n")
            yield m.start("name"), m.end("name"), f"name:{gender}", m["name"]
            at = m.end()
            continue
        # The whole words around the anchor, and some after it, as a value starts in its first word.
        begin = near
        while begin > at and not text[begin - 1].isspace():
            begin -= 1
        stop = SPACE.search(text, near)
        word_end = stop.start() if stop else len(text)
        stop = SPACE.search(text, max(word_end, near + REACH))
        m = FOUND.search(text, begin, stop.start() if stop else len(text))
        if m and m.start() < word_end and m.lastgroup == "phone" and m[0][0].isdigit() and not grouped_phone(m[0]):
            at = re.compile(r"\d+").match(text, m.start()).end()  # a number may still begin with the next group
        elif m and m.start() < word_end:
            yield m.start(), m.end(), m.lastgroup, m[0]
            at = m.end()
        else:
            at = max(word_end, near + 1)


def _values(kind: str, value: str) -> list[tuple[str, str]]:
    """The kinds and values that have a surrogate each: the words of a name, else the value."""
    return [(k, v) for *_, k, v in name_words(kind, value)] if kind.startswith("name:") else [(kind, value)]


def replacement(kind: str, value: str, key: bytes, attempts: dict[tuple[str, str], int]) -> str:
    """The surrogate of what find() gave, with the attempt of each value that had to draw again."""
    if not kind.startswith("name:"):
        return surrogate(kind, value, key, attempts.get((kind, value), 0))
    out, end = [], 0
    for a, b, k, v in name_words(kind, value):
        made = surrogate(k, v, key, attempts.get((k, v), 0))
        out += [value[end:a], made.upper() if value[a:b].isupper() else made.capitalize()]
        end = b
    return "".join(out)


def _drawn(values: DataFrame, key: bytes) -> DataFrame:
    """kind, value and attempt, with the surrogate of that attempt."""

    def draw(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for t in tables:
            t["surrogate"] = [surrogate(k, v, key, a) for k, v, a in zip(t["kind"], t["value"], t["attempt"])]
            yield t

    return values.select("kind", "value", "attempt").mapInPandas(draw, "kind string, value string, attempt int, surrogate string")


def _settled(values: DataFrame, key: bytes) -> DataFrame:
    """Attempts after which all distinct values have distinct surrogates, none of them a real value."""
    now = stored(_drawn(values.withColumn("attempt", F.lit(0)), key), "surrogates")
    claim = lambda real, attempt: F.struct(
        F.lit(real).alias("real"), attempt.alias("attempt"), F.xxhash64("kind", "value").alias("order"), "kind", "value"
    )
    real = values.select(F.col("value").alias("surrogate"), claim(1, F.lit(0)).alias("claim"))
    while True:
        # A text is first of all its real owner's, then that of the value that has drawn most often.
        claims = now.select("surrogate", claim(0, F.col("attempt")).alias("claim")).unionByName(real)
        taken = claims.groupBy("surrogate").agg(F.max("claim").alias("owner"), F.count("*").alias("n")).where("n > 1")
        lost = (F.col("owner.real") == 1) | (F.col("kind") != F.col("owner.kind")) | (F.col("value") != F.col("owner.value"))
        judged = now.join(taken, "surrogate", "left").withColumn("again", F.coalesce(lost, F.lit(False)))
        judged = stored(judged.select("kind", "value", "attempt", "surrogate", "again"), "surrogates")
        if judged.where("again").isEmpty():
            return judged.drop("again")
        retried = _drawn(judged.where("again").withColumn("attempt", F.col("attempt") + 1), key)
        now = stored(judged.where("not again").drop("again").unionByName(retried), "surrogates")


def replace_personal(docs: DataFrame, key: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the id, the text with surrogates, and ``replaced``, how many values it had.

    Null texts stay null. Rows that share an id are replaced each. Texts without personal data
    come back unchanged. Whoever has ``key`` can tell which surrogate a known value has, so keep it secret.
    """
    slim = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def detect(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for t in tables:
            found = {(i, *value) for i, s in zip(t["id"], t["text"]) for _, _, *held in find(s) for value in _values(*held)}
            yield pd.DataFrame(sorted(found, key=str), columns=["id", "kind", "value"])

    id_type = slim.schema["id"].dataType.simpleString()
    found = stored(
        slim.where("text is not null and id is not null").mapInPandas(detect, f"id {id_type}, kind string, value string"),
        "personal-values",
    )
    again = _settled(found.select("kind", "value").distinct(), key).where("attempt > 0")
    # Only values that had to draw again are sent back to the documents that hold them.
    attempts = found.join(again, ["kind", "value"]).groupBy(F.col("id").alias("of")).agg(
        F.collect_set(F.struct("kind", "value", "attempt")).alias("attempts")
    )

    def replace(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for t in tables:
            texts, counts = [], []
            for s, retried in zip(t["text"], t["attempts"]):
                attempt = {(a["kind"], a["value"]): a["attempt"] for a in retried} if retried is not None else {}
                out, end, n = [], 0, 0
                for a, b, kind, value in find(s or ""):
                    out += [s[end:a], replacement(kind, value, key, attempt)]
                    end, n = b, n + 1
                texts.append("".join(out) + s[end:] if n else s)
                counts.append(n)
            yield pd.DataFrame({"id": t["id"], "text": texts, "replaced": counts})

    joined = slim.join(attempts, F.col("id") == F.col("of"), "left").drop("of")
    return joined.mapInPandas(replace, f"id {id_type}, text string, replaced long").toDF(id, text, "replaced")
