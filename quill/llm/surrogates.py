"""Replacing personal data by surrogates.

Detected entities get keyed replacements of the same type, script and format:
digits stay digits, letters stay letters of their case, given names keep the
gender that their title tells.  One table of all distinct entities decides each
surrogate once, so an entity reads the same wherever it occurs.  Surrogates
that collide with each other or with a real entity are drawn again.

Each word of a name is an entity of its own, whatever title stands before it, so
'Mr Smith', 'Mr. John Smith' and a later 'Smith' still read as one person.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.llm.batches import slices
from quill.llm.tables import stored

# Titles and given names by script and gender.
TITLES = {
    ("latin", "m"): ["Mr", "Herr", "Monsieur", "Señor"],
    ("latin", "f"): ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora"],
    ("cyrillic", "m"): ["Господин"],
    ("cyrillic", "f"): ["Госпожа"],
    ("latin", ""): ["Dr", "Prof", "Professor", "Doctor", "Doktor"],
    ("cyrillic", ""): ["Доктор", "Профессор"],
}
GIVEN_NAMES = {
    ("latin", "m"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Paul", "Simon"],
    ("latin", "f"): ["Anna", "Clara", "Diana", "Emma", "Helena", "Ines", "Julia", "Laura", "Maria", "Nora", "Sara", "Vera"],
    ("cyrillic", "m"): ["Антон", "Борис", "Иван", "Олег", "Павел", "Юрий"],
    ("cyrillic", "f"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Ольга"],
}
for script in ("latin", "cyrillic"):
    GIVEN_NAMES[script, ""] = GIVEN_NAMES[script, "m"] + GIVEN_NAMES[script, "f"]
TITLE_OF = {title: key for key, titles in TITLES.items() for title in titles}
ANY_TITLE = "|".join(TITLE_OF)
CAPITAL = "[" + "".join(c for c in map(chr, range(0x530)) if c.isupper()) + "]"
REST = r"(?:[\w-]|['’](?!s\b))*"  # of a word, without a possessive ending
# Capitalised words that begin sentences; beside a name they are no part of it.
OPENERS = ("A After All Although An And As At Because Before But By For From Had Has He Her His How However If In Is It "
           "Its My No Not Now Of On Or Our She So That The Their Then There They This To Was We What When Where Which "
           "While Who Why With Yes Yet You Your Aber Als Und Der Die Das Er Sie Wenn El La Los Las Y Pero Cuando Le Les "
           "Et Mais Quand И А Но Он Она Они Когда Если В На").split()
NO_OPENER = rf"(?!(?:{'|'.join(OPENERS)})\b)"
FURTHER = rf"(?: (?:(?:van|von|de|der|den|del|di|da|la|bin|al) )*{NO_OPENER}(?:{CAPITAL}\.(?= ?{CAPITAL})|{CAPITAL}{REST}))"
# A title for both genders is also a common noun, so a word in small letters after it is no name.
TITLE_RUN = (rf"(?:(?:{'|'.join(t for t, g in TITLE_OF.items() if g[1])})(?:\. ?| )"
             rf"|(?:{'|'.join(t for t, g in TITLE_OF.items() if not g[1])})(?:\. ?| )(?![a-zß-ÿа-яё]){NO_OPENER})+")
PATTERN = re.compile(
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<secret>(?<![0-9A-Za-z])[0-9a-fA-F]{32,128}(?![0-9A-Za-z]))"
    r"|(?P<address>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d))"
    r"|(?P<phone>(?<!\w)\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\w))"
    r"|(?P<number>(?<!\w)\d(?:[ -]?\d){8,18}(?!\w))"
    rf"|(?P<name>(?<!\w){TITLE_RUN}(?:(?:{CAPITAL}\. ?)+{CAPITAL}{REST}|[^\W\d_]{REST}){FURTHER}{{0,3}})")
TITLED = re.compile(TITLE_RUN)
NAME_WORD = re.compile(rf"(?<!\w)(?!(?:van|von|de|der|den|del|di|da|la|bin|al) )[^\W\d_]{REST}")
HINT = re.compile(rf"[@\d]|{ANY_TITLE}")  # texts without any have no entity
ENTITY = "kind string, value string"
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "абвгдежзиклмнопрстуфхцчшыэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЫЭЮЯ"]


def _name_words(text: str, titled: list[re.Match]) -> list[tuple[str, str, int, int]]:
    """The words of all names in a text with titled ones: those after titles
    and every other mention.  A surname has kind ``name``, a given name
    ``given`` with script and gender, an initial ``initial``."""
    found, kinds, surnames = {}, {}, set()
    for match in titled:
        title = TITLED.match(match.group())
        groups = [TITLE_OF[t] for t in re.findall(r"\w+", title.group())]
        group = max(groups, key=lambda g: g[1])
        words = list(NAME_WORD.finditer(text, match.start() + title.end(), match.end()))
        for word in words:
            value, last = word.group().lower(), word is words[-1]
            kind = "name" if last else "initial" if len(value) == 1 else " ".join(["given", *group]).strip()
            found[word.span()] = None
            if last:
                surnames.add(word.group())
            if kind != "initial" and (len(kind) > len(kinds.get(value, "")) or last):
                kinds[value] = kind
    # Initials and given names before a surname that has no title there.  A word
    # that the text also has in small letters is taken for an ordinary one.
    plain = set(re.findall(r"\w+", text))
    before = (rf"(?<!\w)((?:{NO_OPENER}(?!(?:{ANY_TITLE})\b){CAPITAL}(?:\. ?|{REST} )){{1,3}})"
              rf"(?:{'|'.join(map(re.escape, sorted(surnames)))})(?!\w)")
    for match in re.finditer(before, text):
        for word in NAME_WORD.finditer(text, match.start(1), match.end(1)):
            value = word.group().lower()
            if len(value) == 1:
                found[word.span()] = None
            elif value not in plain:
                kinds.setdefault(value, "given cyrillic" if "Ѐ" <= value[0] else "given latin")
    known = "|".join(re.escape(w) for w in sorted(kinds, key=len, reverse=True) if len(w) > 1)
    if known:
        found |= {m.span(): None for m in re.finditer(rf"(?<!\w)(?:{known})(?!\w)", text, re.IGNORECASE)
                  if m.group()[0].isupper()}
    return [(kinds.get(value, "initial"), value, *span) for span in found for value in [text[slice(*span)].lower()]]


def entities(text: str | None) -> list[tuple[str, str, int, int]]:
    """(kind, value, start, end) in order; spellings of one entity share a value."""
    if not text or not HINT.search(text):
        return []
    found, titled = [], []
    for match in PATTERN.finditer(text):
        kind, value = match.lastgroup, match.group()
        if kind == "name":
            titled.append(match)
            continue
        value = re.sub(r"\D", "", value) if kind in ("phone", "number") else value.lower()
        found.append((kind, value, *match.span()))
    if not titled:
        return found
    apart, at = [], 0
    for entity in sorted(found + _name_words(text, titled), key=lambda e: (e[2], -e[3])):
        if entity[2] >= at:
            apart.append(entity)
            at = entity[3]
    return apart


def surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """The replacement of a value, of the same length except for names and addresses.

    Later attempts make it longer, so a free one is found however many values there are."""
    blocks = (hmac.new(key, f"{kind}\n{value}\n{attempt}\n{i}".encode(), hashlib.sha256).digest() for i in count())
    draws = (byte for block in blocks for byte in block)

    def draw(most: int) -> int:
        return (next(draws) << 16 | next(draws) << 8 | next(draws)) % most

    def like(text: str) -> str:
        alphabets = ["0123456789abcdef"] if kind == "secret" else ALPHABETS
        out = []
        for c in text:
            alphabet = next((a for a in alphabets if c in a), None)
            out.append(alphabet[draw(len(alphabet))] if alphabet else c if c.isascii() else ALPHABETS[1][draw(26)])
        return "".join(out)

    if kind == "address":
        return ".".join(str(1 + draw(254)) for _ in range(4))
    if kind == "email":
        name, _, domain = value.rpartition("@")
        host, _, top = domain.rpartition(".")
        return f"{like(name + 'a' * (attempt // 2))}@{like(host)}.{top}"
    if kind.startswith("given"):
        script, gender = (kind.split(" ") + [""])[1:3]
        names = GIVEN_NAMES[script, gender]
        return "-".join(names[draw(len(names))] for _ in range(attempt + 1)).lower()
    if kind in ("name", "initial"):
        return like(value + value[-1] * attempt)
    return like(value + "0" * (attempt // 4))


def _in_format(original: str, kind: str, replacement: str) -> str:
    if kind in ("phone", "number"):
        digits = iter(replacement)
        return re.sub(r"\d", lambda _: next(digits), original) + "".join(digits)
    if kind.startswith(("name", "given", "initial")):
        return (replacement.upper() if original.isupper() and len(original) > 1
                else replacement.title() if original[0].isupper() else replacement)
    return replacement.upper() if original.isupper() and kind in ("email", "secret") else replacement


def _next_letter(letter: str, key: bytes) -> str:
    """The letter after this one in a keyed order of its alphabet.  No letter
    stays, and no two become the same."""
    alphabet = next((a for a in ALPHABETS if letter in a), None)
    if alphabet is None:
        return surrogate(key, "initial", letter, 0)
    order = sorted(alphabet, key=lambda c: hmac.new(key, f"initial\n{c}".encode(), hashlib.sha256).digest())
    return order[(order.index(letter) + 1) % len(order)]


def _initials(found: list[tuple[str, str, int, int]], known: dict[tuple[str, str], str], key: bytes) -> dict[str, str]:
    """Replacements of a text's initials, all different: that of the surrogate
    for a given name in the same text, else the next free letter."""
    chosen, free = {}, []
    for value in sorted({value for kind, value, *_ in found if kind == "initial"}):
        given = next((new for (kind, name), new in sorted(known.items()) if kind.startswith("given") and name[0] == value), "")
        if given and given[0] not in chosen.values():
            chosen[value] = given[0]
        else:
            free.append(value)
    for value in free:
        letter = _next_letter(value, key)
        for _ in range(len(chosen)):
            if letter in chosen.values():
                letter = _next_letter(letter, key)
        chosen[value] = letter
    return chosen


def _draw_all(found: DataFrame, key: bytes) -> DataFrame:
    """Surrogates for rows (``kind``, ``value``, ``attempt``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[batch[c].to_pylist() for c in ("kind", "value", "attempt")])
            yield batch.append_column("surrogate", pa.array([surrogate(key, *row) for row in rows], pa.string()))
    return found.mapInArrow(run, f"{ENTITY}, attempt int, surrogate string")


def choose_surrogates(distinct: DataFrame, key: bytes) -> DataFrame:
    """One surrogate per distinct (``kind``, ``value``), all different from
    each other and from every real value of their kind; given names are one kind
    here, whatever their script and gender."""
    distinct = stored(distinct.withColumn("family", F.substring_index("kind", " ", 1)), "entities")
    open_, chosen = distinct.select("kind", "value", F.lit(0).alias("attempt")), None
    while True:
        drawn = _draw_all(open_, key)
        drawn = stored(drawn if chosen is None else chosen.unionByName(drawn), "surrogates")
        drawn = drawn.withColumn("family", F.substring_index("kind", " ", 1))
        real = distinct.select("family", F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
        owners = drawn.groupBy("family", "surrogate").agg(F.min(F.struct("attempt", "value", "kind")).alias("owner"))
        checked = drawn.join(owners, ["family", "surrogate"]).join(real, ["family", "surrogate"], "left")
        # One value may have several kinds, such as a name that women and men have.
        good = F.col("real").isNull() & (F.col("owner.value") == F.col("value"))
        checked = stored(checked.select("kind", "value", "attempt", "surrogate", good.alias("good")), "surrogates")
        chosen = checked.where("good").drop("good")
        open_ = checked.where("not good").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        if open_.isEmpty():
            return chosen


def replace_personal_data(docs: DataFrame, key: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Replaces e-mail and network addresses, phone, card and other long
    numbers, hexadecimal secrets and names in ``text``.  A name is found by a
    title before it, and then wherever else the same text mentions it.

    The same ``key`` gives the same surrogates for the same corpus.  ``n_replaced``
    is added, or replaces a column of that name.  Null texts stay null.  Rows
    without an entity are never shuffled; equal rows are treated alike.
    """
    columns = [c for c in docs.columns if c != "n_replaced"]
    kept = docs.select(F.struct(*columns).alias("row"), F.xxhash64(doc_id, text).alias("row_key"), F.col(text).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row_key"].to_pylist()
            found = [(k, kind, value) for k, t in zip(keys, batch["text"].to_pylist())
                     for kind, value in dict.fromkeys(e[:2] for e in entities(t)) if kind != "initial"]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in
                                              enumerate([pa.int64(), pa.string(), pa.string()])], ["row_key", "kind", "value"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("private", pa.array([bool(entities(t)) for t in batch["text"].to_pylist()], pa.bool_()))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                texts, counts = [], []
                for t, pairs in zip(rows["text"].to_pylist(), rows["pairs"].to_pylist()):
                    known = {(p["kind"], p["value"]): p["surrogate"] for p in pairs}
                    parts, at, found = [], 0, entities(t)
                    initials = _initials(found, known, key)
                    for kind, value, start, end in found:
                        new = initials[value] if kind == "initial" else known[kind, value]
                        parts += [t[at:start], _in_format(t[start:end], kind, new)]
                        at = end
                    texts.append("".join([*parts, t[at:]]))
                    counts.append(len(found))
                yield pa.RecordBatch.from_arrays([rows["row"], pa.array(texts, pa.string()), pa.array(counts, pa.int32())],
                                                 ["row", "text", "n_replaced"])

    found = stored(kept.select("row_key", "text").mapInArrow(find, f"row_key long, {ENTITY}").distinct(), "entity-places")
    chosen = choose_surrogates(found.select("kind", "value").distinct(), key)
    pairs = found.join(chosen, ["kind", "value"]).groupBy("row_key").agg(
        F.collect_list(F.struct("kind", "value", "surrogate")).alias("pairs"))
    marked = kept.mapInArrow(mark, kept.select("*", F.lit(True).alias("private")).schema)
    clean = marked.where("not private").select("row", "text", F.lit(0).alias("n_replaced"))
    private = marked.where("private").join(pairs, "row_key").select("row", "text", "pairs")
    changed = private.mapInArrow(replace, clean.schema)
    return clean.unionByName(changed).select(
        *[(F.col("text") if c == text else F.col("row")[c]).alias(c) for c in columns], "n_replaced")
