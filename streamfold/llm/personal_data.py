"""Personal data and secrets in texts, found by weak supervision, and masked.

E-mail addresses, IP addresses, card and phone numbers have a form that settles
them.  Secrets (keys, tokens, passwords), names of people and street addresses
don't: for those, labelers by form, by word lists and by context vote on every
candidate in the corpus.  Expectation maximisation estimates from the votes how
far each labeler can be trusted, and the resulting labels train the classifier
that decides on each span.

Candidates are, for secrets, whatever follows a credential word and a sign such
as ``=``, at any length, and long runs that mix letters and digits anywhere; for
street addresses, a house number beside a word for a street; for names, up to four
capitalised words that hold a common given name or follow words that introduce a
person.  Not covered: passwords in plain sentences without a digit ("the password
is swordfish"), names without such a sign, in lower case or in scripts without
capitals, and addresses without a house number.

Labelers and classifier see a candidate as one of a few thousand codes, so all
candidates of a corpus are counted natively and the estimation works on counts.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.llm.tables import read_table
from streamfold.llm.words import blocks

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does; looking back keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LONG_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
_KEY_FORM = re.compile(r"AKIA[0-9A-Z]{16}|gh[opsu]_\w{30,}|sk-\w{20,}|[0-9a-f]{16,}")
_CREDENTIAL = re.compile(r"(?i)pass(?:word|wd|phrase|code)|pwd|token|secret|api.?key|credential|auth(?!or)")
_NAMED_VALUE = re.compile(
    r"(?i)(?:pass(?:word|wd|phrase|code)|pwd|token|secret(?:[_ -]?(?:access[_ -]?)?key)?|api[_ -]?key|credential|authorization)s?"
    r"[\"']?(?P<sign>\s?[=:]\s?|\s(?:is|was)\s)(?:bearer\s|basic\s)?(?:\"(?P<double>[^\"\s]+)\"|'(?P<single>[^'\s]+)'|(?P<bare>\S+))"
)
#: A text without any of these, in lower case, names no credential.
_CREDENTIAL_PARTS = ("pass", "pwd", "token", "secret", "key", "credential", "authorization")
_CHANGE = re.compile(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")

# Common given names, and places, of the languages that the corpus holds.
GIVEN_NAMES = frozenset(
    """Alexander Alice Amy Ana Andrea Andreas Andrew Angela Anna Anne Anthony Antonio Barbara Benjamin Brian Carlos Carmen
    Caroline Catherine Charles Charlotte Christian Christina Christine Christopher Claire Claudia Daniel David Deborah Diego
    Donald Edward Elena Elizabeth Emily Emma Eric Eva Felix Fernando Francisco Frank Franz George Grace Hannah Hans Helen
    Henry Isabel Jack Jacques James Jane Javier Jean Jennifer Jessica Joan John Jonas Jorge Joseph Juan Julia Jürgen Karen
    Karl Katharina Kevin Klaus Laura Lena Linda Lisa Louis Lucas Lucy Luis Manuel Maria María Marie Mark Martin Mary Matthew
    Maximilian Michael Michel Miguel Monika Nancy Nicolas Olivia Pablo Patricia Patrick Paul Pedro Peter Petra Philippe
    Pierre Rachel Rebecca Richard Robert Ruth Samuel Sandra Sarah Sofia Sophie Stefan Stephen Steven Susan Thomas Ursula
    Victoria Walter William Wolfgang""".split()
)
PLACES = frozenset(
    """Amsterdam Austria Barcelona Berlin Birmingham Bordeaux Boston Brussels Chicago Cologne Dallas Dresden Dublin Edinburgh
    England Europe France Frankfurt Geneva Germany Glasgow Hamburg Houston Ireland Köln Leeds Leipzig Lille Lisbon Liverpool
    London Lyon Madrid Manchester Marseille Mexico Miami Munich München Nantes Nice Oxford Paris Philadelphia Rome Scotland
    Seattle Sevilla Seville Spain Stuttgart Switzerland Sydney Toronto Toulouse Valencia Vienna Wales Washington Wien
    Zurich Zürich""".split()
)
_CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+(?:[-'][A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+)?"
_ADDRESSED = r"(?:Mr|Mrs|Ms|Dr|Prof|Mme|Mlle|Sr|Sra)\.? |(?:Herrn?|Frau|Monsieur|Madame|Señora?|Dear|Liebe[r]?|Cher|Chère|Querid[oa]) "
_NAME = re.compile(rf"(?<!\w)(?P<cue>{_ADDRESSED})?(?P<name>{_CAPITALISED}(?: (?:[A-Z]\. )?{_CAPITALISED}){{0,3}})(?!\w)")
_NAME_CONTEXT = re.compile(r"(?i)(?:name(?:d| is|:)|contact:?|signed(?: by|:)|written by|author:|regards,|sincerely,|i am|ich bin|je suis|soy)\s*$")
_STREET = re.compile(
    rf"(?<!\w)(?:[0-9]{{1,5}}[a-z]? (?:{_CAPITALISED} ){{1,3}}(?:Street|Road|Avenue|Lane|Drive|Boulevard|Court|Square)"
    rf"|[0-9]{{1,5}}[a-z]? (?:{_CAPITALISED} ){{1,3}}(?P<short>St|Rd|Ave|Ln|Blvd|Way|Place)"
    rf"|[A-ZÄÖÜ][a-zäöüß]{{2,30}}(?:straße|strasse|str\.|gasse|allee|platz) [0-9]{{1,4}}[a-z]?"
    rf"|[0-9]{{1,4}},? (?:rue|avenue|boulevard|chemin) (?:de |du |des |la |le )*{_CAPITALISED}"
    rf"|(?:Calle|Avenida|Plaza|Paseo) (?:de |del |la )*{_CAPITALISED},? [0-9]{{1,4}})(?!\w)"
)
_HOME = re.compile(r"(?i)(?:address|lives?|living|ship|deliver|wohn|anschrift|adresse|habite|vive|direcci[oó]n)\W(?:\w+\W+){0,2}$")
_POSTCODE = re.compile(r"[0-9]{5}(?![0-9])|[A-Z]{1,2}[0-9]{1,2}[A-Z]? [0-9][A-Z]{2}")

#: Kinds that the votes decide.
LEARNED = ("secret", "address", "name")
#: Votes of a labeler (against, none, for), labelers, forms a candidate can have, and codes of a kind.
VOTES, LABELERS, FORMS = 3, 4, 45
CODES = FORMS * VOTES**LABELERS

_MARKS = np.zeros(256, dtype=bool)
_MARKS[[*b"0123456789@=:", *range(0x41, 0x5B), 0xC3]] = True


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def formal_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that their form settles: by kind, then start; ends are exclusive."""
    out, after, at = [], 0, text.find("@")
    while at >= 0:
        start = at - (len(part := text[after:at]) - len(part.rstrip(_LOCAL)))
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            out.append(("email", start, found.end()))
        after = found.end() if found else at + 1
        at = text.find("@", after)
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            out.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append(("phone", *m.span()))
    return out


def _code(kind: str, form: int, *votes: int) -> int:
    for vote in votes:
        form = form * VOTES + vote
    return LEARNED.index(kind) * CODES + form


def _secret(text: str, start: int, end: int, sign: str | None) -> tuple[int, int, int]:
    """A candidate for a secret; ``sign`` stands between it and the credential word before it."""
    word, before, next_ = text[start:end], text[max(0, start - 24) : start], text[end : end + 2]
    changes = len(_CHANGE.findall(word)) / len(word)
    # A plain word after "is", or with a sentence going on behind it.
    prose = sign is not None and word.isalpha() and (sign.strip() in ("is", "was") or sign.endswith(" ") and next_[:1] == " " and next_[1:].isalpha())
    by_form = 2 if _KEY_FORM.fullmatch(word) else 1
    by_word = 2 if sign is not None or _CREDENTIAL.search(before) else 1
    if prose:
        by_context = 0
    elif sign is not None or re.search(r"[=:]\s?[\"']?$", before):
        by_context = 2
    else:
        by_context = 0 if before[-1:] in ("@", ".", "/") or next_[:1] in ("@", "/") else 1
    by_mixture = 2 if changes >= 0.15 else 1 if changes >= 0.05 or sign is not None and not prose else 0
    if word.isalpha():
        alphabet = 4
    else:
        alphabet = 0 if re.fullmatch("[0-9a-f]+", word) else 1 if re.fullmatch("[0-9A-Z]+", word) else 2 if word.isalnum() else 3
    form = (alphabet * 3 + min(2, len(word) // 16)) * 3 + min(2, int(changes * 8))
    return start, end, _code("secret", form, by_form, by_word, by_context, by_mixture)


def secret_candidates(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, code)`` of whatever a credential word names, at any length, and
    of each long run of letters and digits; the code holds the votes and the form."""
    out, low = [], text.lower()
    if any(part in low for part in _CREDENTIAL_PARTS):
        for m in _NAMED_VALUE.finditer(text):
            start, end = m.span(m.lastgroup)
            if m.lastgroup == "bare":
                end = start + len(m["bare"].rstrip(".,;:!?)]}\"'"))
            if start < end:
                out.append(_secret(text, start, end, m["sign"]))
    named = iter([*out, (len(text) + 1, len(text) + 1, 0)])
    after = next(named)
    for m in _LONG_RUN.finditer(text):
        while after[1] <= m.start():
            after = next(named)
        word = m[0]
        if m.end() <= after[0] and any(c.isdigit() for c in word) and any(c.isalpha() for c in word):
            out.append(_secret(text, *m.span(), None))
    return out


def name_candidates(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, code)`` of runs of capitalised words that may name a person."""
    out = []
    for m in _NAME.finditer(text):
        words = m["name"].split(" ")
        known = GIVEN_NAMES.intersection(words[:-1] or words)
        introduced = m["cue"] or len(words) > 1 and _NAME_CONTEXT.search(text, max(0, m.start() - 24), m.start())
        # A run that repeats a word is a heading or filler, not a person.
        if not introduced and (not known or len(words) == 1) or len(set(words)) < len(words):
            continue
        by_names = 2 if known else 0
        by_context = 2 if introduced else 0
        by_places = 0 if PLACES.intersection(words) else 1
        by_form = 2 if 2 <= len(words) <= 3 else 0
        out.append((*m.span("name"), _code("name", len(words) - 1, by_names, by_context, by_places, by_form)))
    return out


def address_candidates(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, code)`` of house numbers beside a word for a street."""
    out = []
    for m in _STREET.finditer(text):
        behind = text[m.end() : m.end() + 40]
        by_form = 1 if m["short"] else 2
        by_places = 2 if PLACES.intersection(re.findall(_CAPITALISED, behind)) else 1
        by_postcode = 2 if _POSTCODE.search(behind) else 1
        by_context = 2 if _HOME.search(text, max(0, m.start() - 40), m.start()) else 1
        out.append((*m.span(), _code("address", 0, by_form, by_places, by_postcode, by_context)))
    return out


def candidates(text: str) -> list[tuple[int, int, int]]:
    """Candidates of every kind that the votes decide, by kind, then start."""
    return sorted(secret_candidates(text)) + address_candidates(text) + name_candidates(text)


def _votes(codes: np.ndarray) -> np.ndarray:
    return np.stack([codes // VOTES**k % VOTES for k in reversed(range(LABELERS))], axis=1)


def reliabilities(codes: np.ndarray, counts: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation over the votes: the chance of each vote of each
    labeler given the truth ``[labeler, truth, vote]``, and each code's chance to be
    what it may be.  It starts from the votes' majority.  No vote says nothing.  The
    chance returned leaves out the share of true ones in the corpus: a span needs votes
    of its own."""
    votes = _votes(codes)
    chance = 1 / (1 + np.exp(-2.0 * (votes - 1).sum(axis=1)))
    for _ in range(rounds):
        weight = np.stack([(1 - chance) * counts, chance * counts])
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        table = np.ones((LABELERS, 2, VOTES))
        for k in range(LABELERS):
            for truth in (0, 1):
                # A labeler is taken to be right more often than wrong until votes say otherwise.
                table[k, truth, 2 * truth] += 2
                table[k, truth] += np.bincount(votes[:, k], weight[truth], VOTES)
        table[:, :, 1] = 0
        table /= table.sum(axis=2, keepdims=True)
        table[:, :, 1] = 1
        logs = sum(np.log(table[k][:, votes[:, k]]).T for k in range(LABELERS))
        against = logs[:, 0] - logs[:, 1]
        chance = 1 / (1 + np.exp(np.clip(against + np.log(prior[0] / prior[1]), -50, 50)))
    return table, 1 / (1 + np.exp(np.clip(against, -50, 50)))


def _traits(codes: np.ndarray) -> np.ndarray:
    """One column for each trait of a candidate: its form and its surroundings."""
    form, votes = codes // VOTES**LABELERS, _votes(codes)
    parts = [(form // 9, 5), (form // 3 % 3, 3), (form % 3, 3), *((votes[:, k], VOTES) for k in range(LABELERS))]
    return np.hstack([np.eye(n)[x] for x, n in parts])


def accepted_codes(codes: np.ndarray, counts: np.ndarray, steps: int = 3000) -> np.ndarray:
    """For every code of one kind whether the span classifier accepts it: a logistic
    regression on traits, trained on the labels that the votes imply.

    A tenth of the weight lies evenly on all codes, labelled by the majority of their
    votes, which settles traits that the corpus doesn't show."""
    every = np.arange(CODES)
    chance, share = 1 / (1 + np.exp(-2.0 * (_votes(every) - 1).sum(axis=1))), np.full(len(every), 0.1 / len(every))
    if len(codes):
        chance = np.r_[reliabilities(codes, counts)[1], chance]
        share = np.r_[0.9 * counts / counts.sum(), share]
    traits = _traits(np.r_[codes, every])
    weight, offset = np.zeros(traits.shape[1]), 0.0
    for _ in range(steps):
        error = (1 / (1 + np.exp(-(traits @ weight + offset))) - chance) * share
        weight -= 2.0 * (traits.T @ error + 1e-4 * weight)
        offset -= 2.0 * error.sum()
    return _traits(every) @ weight + offset > 0


def _texts(column: pa.Array):
    """``(row, text)`` of the rows that hold a digit, an @ or a capital letter, or a
    sign that can follow a credential word; others have no spans."""
    for begin, after, data, bounds in blocks(column):
        marks = np.r_[0, np.cumsum(_MARKS[data])]
        for k in np.flatnonzero(marks[bounds[1:]] > marks[bounds[:-1]]).tolist():
            yield begin + k, data[bounds[k] : bounds[k + 1]].tobytes().decode()


def train(docs: DataFrame) -> np.ndarray:
    """Learn from all of ``docs(text)`` which candidates to accept."""

    def codes(text: pa.Array) -> pa.Array:
        out = [[] for _ in range(len(text))]
        for row, value in _texts(text):
            out[row] = [code for _, _, code in candidates(value)]
        return pa.array(out, pa.list_(pa.int32()))

    found = docs.select(F.explode(F.arrow_udf(codes, "array<int>")("text")).alias("code"))
    # At most one row for each possible code.
    counts = found.groupBy("code").count().orderBy("code").toArrow()
    code, count = counts["code"].to_numpy().astype(np.int64), counts["count"].to_numpy().astype(float)
    return np.concatenate([accepted_codes(code[of] - k * CODES, count[of]) for k in range(len(LEARNED)) for of in [code // CODES == k]])


def all_spans(text: str, accepted: np.ndarray) -> list[tuple[str, int, int]]:
    """Formal spans, then accepted ones that overlap none before them."""
    out = formal_spans(text)
    learned = [(LEARNED[code // CODES], a, b) for a, b, code in candidates(text) if accepted[code]]
    if learned:
        taken = bytearray(len(text))
        for _, a, b in out:
            taken[a:b] = b"\1" * (b - a)
        for kind, a, b in learned:
            if taken.find(1, a, b) < 0:
                taken[a:b] = b"\1" * (b - a)
                out.append((kind, a, b))
    return out


def find_spans(accepted: np.ndarray):
    """Column function: spans of personal data in a text, by kind, then start, in
    code points.  A null or empty text has none."""

    def run(text: pa.Array) -> pa.Array:
        out = [[] for _ in range(len(text))]
        for row, value in _texts(text):
            out[row] = [{"kind": k, "start": a, "end": b} for k, a, b in all_spans(value, accepted)]
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(run, SPANS)


def mask(accepted: np.ndarray):
    """Column function: the text with each span replaced by its kind, as ``[EMAIL]``.
    Overlapping spans become one; texts without spans stay as they are, null too."""

    def run(text: pa.Array) -> pa.Array:
        changed = {}
        for row, value in _texts(text):
            parts, at = [], 0
            for kind, start, end in sorted(all_spans(value, accepted), key=lambda s: (s[1], -s[2])):
                if start >= at:
                    parts += [value[at:start], f"[{kind.upper()}]"]
                at = max(at, end)
            if parts:
                changed[row] = "".join(parts) + value[at:]
        if not changed:
            return text
        rows = np.zeros(len(text), dtype=bool)
        rows[list(changed)] = True
        return pa.compute.replace_with_mask(text, pa.array(rows), pa.array([changed[k] for k in sorted(changed)], text.type))

    return F.arrow_udf(run, "string")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and where it stands."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", find_spans(train(docs))("text").alias("found"))
    is_formal = lambda s: s["kind"].isin(*KINDS)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    counts, learned = ([number(kind).alias(f"n_{kind}") for kind in kinds] for kinds in (KINDS, LEARNED))
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("found", is_formal)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"), *learned)
