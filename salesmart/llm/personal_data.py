"""Personal data in text: fixed patterns, and a boosted classifier for what they miss.

Addresses, numbers and cards in their standard form follow from a pattern and a
check, and are always reported.  People also write ``name (at) host (dot) com``,
leave out the country code or group digits in their own way.  Loose patterns
propose such places with high recall, and they overlap each other and much that is
harmless: order numbers, versions, references.  Boosted trees judge each proposal
by its format and the words before it, and a threshold for each kind, set on held
out examples, selects those to report.

No table tells which numbers are personal, so the trees learn from sentences
composed here: each kind in its usual and unusual forms, and look-alikes.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban")
SPANS = "array<struct<kind:string,start:int,end:int,fixed:boolean,score:double>>"
Span = tuple[str, int, int]

# A match can only start where its first run of characters starts, so none is tried from inside a run.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_PROPOSALS = [
    ("email", re.compile(r"\b[A-Za-z0-9._%+-]{1,64} ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]+(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Za-z0-9-]+)+", re.I)),
    ("email", re.compile(r"\b[A-Za-z0-9._%+-]{1,64} at [A-Za-z0-9-]+ dot [A-Za-z]{2,}\b", re.I)),
    ("ip", re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){3,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")),
    ("phone", re.compile(r"(?<![\w+.-])\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,5}){1,4}(?![\w-])")),
    ("card", re.compile(r"(?<![\w.-])[0-9]{4}(?:[ ./-]?[0-9]{2,6}){2,4}(?![\w-])")),
    ("iban", re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b")),
]
# Words before a value that speak for or against each reading.
_CUES = [
    re.compile(words, re.I)
    for words in (
        r"phone|call|tel\b|tel[.:e]|mobile|fax|dial|ring|handy|llam|appel",
        r"mail|write|contact|reach|kontakt|escrib|écri",
        r"card|visa|master|credit|pay|karte|tarjeta|carte",
        r"iban|account|bank|transfer|konto|cuenta|compte",
        r"\bip\b|host|server|client|address|login|connect",
        r"order|invoice|ref\b|reference|number|no\.|isbn|article|item|part|serial|ticket|bestell|factura",
        r"version|release|build|section|chapter|page|figure|table|date|year|since|score|ratio|total|sum",
    )
]


def passes_luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def fixed_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of all data in standard form, by kind; those of one kind never overlap."""
    found: list[Span] = []
    end = 0
    for match in _DOMAIN.finditer(text):
        # The name is the run of its characters before the sign, as far as no earlier address took them.
        name = _LOCAL.match(text[max(end, text.rfind("@", 0, match.start()) + 1) : match.start()][::-1])
        if name.end():
            end = match.end()
            found.append(("email", match.start() - name.end(), end))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14 and 14 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return found


def proposed_spans(text: str) -> list[Span]:
    """Places that might hold personal data in some other form; they may overlap."""
    return [(kind, *m.span()) for kind, pattern in _PROPOSALS for m in pattern.finditer(text)]


def features(text: str, span: Span) -> list[float]:
    """Format and context of a proposed place, as small numbers."""
    kind, start, end = span
    value, before = text[start:end], text[max(0, start - 48) : start]
    digits, groups = _digits(value), re.findall(r"[0-9]+", value)
    return [
        *[float(kind == k) for k in KINDS],
        len(value),
        len(digits),
        len(groups),
        max(map(len, groups), default=0),
        len(groups[0]) if groups else 0,
        len(set(value) & set(" .-/()")),
        sum(c.isalpha() for c in value),
        float(passes_luhn(digits)) if digits else 0.0,
        float("/" in value),
        float("(" in value),
        float(digits[:1] == "0"),
        *[float(cue.search(before) is not None) for cue in _CUES],
    ]


@dataclass(frozen=True)
class BoostedTrees:
    """Trees that ask the same question everywhere on a level, so a row's leaf is read from three bits."""

    questions: list[list[tuple[int, float]]]
    leaves: np.ndarray

    def logits(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for asked, values in zip(self.questions, self.leaves):
            total += values[sum((rows[:, f] > cut).astype(int) << level for level, (f, cut) in enumerate(asked))]
        return total

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
        """Second-order boosting of the log loss."""
        cuts = [(f, cut) for f in range(rows.shape[1]) for cut in np.unique(np.quantile(rows[:, f], np.linspace(0, 0.95, 12)))]
        answers = np.stack([rows[:, f] > cut for f, cut in cuts]).astype(np.int64)
        logits, questions, leaves = np.zeros(len(rows)), [], []
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-logits))
            slope, bend, leaf, asked = labels - chance, chance * (1 - chance), np.zeros(len(rows), np.int64), []
            for level in range(depth):
                size = 2 << level
                sums = lambda option, of: np.bincount(leaf + (option << level), of, size)
                gains = [(sums(a, slope) ** 2 / (sums(a, bend) + 1)).sum() for a in answers]
                best = int(np.argmax(gains))
                asked.append(cuts[best])
                leaf += answers[best] << level
            values = rate * np.bincount(leaf, slope, 1 << depth) / (np.bincount(leaf, bend, 1 << depth) + 1)
            logits += values[leaf]
            questions.append(asked)
            leaves.append(values)
        return cls(questions, np.array(leaves))


def composed_examples(count: int, seed: int = 3) -> list[tuple[str, Span, bool]]:
    """Sentences with a proposed place each, and whether it holds personal data.

    All names and numbers are invented.  Half of the values follow a fitting
    word, the others stand alone or after words that say nothing.
    """
    random = np.random.default_rng(seed)
    pick = lambda options: options[random.integers(len(options))]
    number = lambda *groups, by=" ": by.join("".join(str(d) for d in random.integers(0, 10, n)) for n in groups)
    name, host = lambda: pick(["anna.k", "j_roe", "m.silva", "info", "tom99"]), lambda: pick(["mail", "web-host", "firm", "uni"])
    quad = lambda: f"{random.integers(1 << 16):x}"
    personal = {
        "email": (["write to", "mail:", "contact", "reach me,"], [lambda: f"{name()} (at) {host()} (dot) org", lambda: f"{name()}[at]{host()}.com", lambda: f"{name()} at {host()} dot com"]),
        "ip": (["client address", "login from", "host", "server ip"], [lambda: ":".join(quad() for _ in range(8))]),
        "phone": (["call", "phone:", "tel.", "mobile", "fax"], [lambda: f"({number(3)}) {number(3, 4, by='-')}", lambda: number(3, 3, 4, by=pick(" .-")), lambda: f"0{number(3)} {number(6 - random.integers(2))[:5]}", lambda: f"0{number(2)}/{number(4, 3)}"]),
        "card": (["card", "paid by visa", "credit card no.", "charge my card"], [lambda: number(4, 4, 4, 4, by=pick(" -./")), lambda: number(4, 6, 5)]),
        "iban": (["iban", "transfer to account", "bank:"], [lambda: pick(["DE", "FR", "ES"]) + number(2, 4, 4, 4, 4, 2)]),
    }
    harmless = (
        ["order", "invoice", "ref", "isbn", "serial", "version", "page", "table", "total", "since", "part", "score", "the", "and"],
        [lambda: number(3, 4, by="-"), lambda: number(4, 2, 2, by="-"), lambda: number(2, 2, 4, by=pick("./")), lambda: number(3, 1, 2, 5, 1, by="-"), lambda: number(4, 4), lambda: number(3, 3), lambda: number(4, 4, 4, 4), lambda: number(2, 3), lambda: number(2, 2, 2), lambda: ":".join(number(2) for _ in range(4)), lambda: pick(["look", "meet us"]) + " at noon dot then", lambda: "AB" + number(2, 4, 4, 4)],
    )
    filler, found = ["it was", "we said", "they took", "so far", "then", "on the", "again"], []
    while len(found) < count:
        kind = pick([*personal, "", "", "", "", ""])
        cues, forms = personal.get(kind, harmless)
        cue = pick(cues) if random.random() < (0.8 if kind else 0.6) else ""
        value = pick(forms)()
        before = f"{pick(filler)} {pick(filler)} {cue} "
        text = f"{before}{value} {pick(filler)}"
        for span in proposed_spans(text):
            if span[1] >= len(before) - 1:
                # Without a fitting word, only forms that nothing else has are personal.
                sure = cue or kind in ("email", "iban", "ip") or "(" in value
                found.append((text, span, bool(span[0] == kind and sure and span[2] - span[1] >= len(value) - 1)))
    return found[:count]


@dataclass(frozen=True)
class ProposalJudge:
    """Trees, the scale that turns their sums into probabilities, and the least probability for each kind."""

    trees: BoostedTrees
    scale: float
    least: dict[str, float]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.scale * self.trees.logits(rows)))


def fit_judge(examples: int = 6000, precision: float = 0.98) -> ProposalJudge:
    """Train on two thirds of the examples; set scale and thresholds on the others.

    A kind's threshold is the lowest above which the wanted precision holds.
    """
    composed = composed_examples(examples)
    rows = np.array([features(text, span) for text, span, _ in composed])
    labels = np.array([label for *_, label in composed], float)
    held = np.arange(len(rows)) % 3 == 0
    trees = BoostedTrees.fit(rows[~held], labels[~held])
    logits, truth = trees.logits(rows[held]), labels[held]
    scales = np.linspace(0.3, 2, 35)
    losses = [np.logaddexp(0, np.where(truth > 0, -1, 1) * s * logits).mean() for s in scales]
    judge = ProposalJudge(trees, float(scales[int(np.argmin(losses))]), {})
    chances, kinds = judge.probabilities(rows[held]), [span[0] for (_, span, _), h in zip(composed, held) if h]
    for kind in KINDS:
        own = np.array([k == kind for k in kinds])
        order = np.argsort(-chances[own])
        right = np.cumsum(truth[own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= precision)
        judge.least[kind] = max(0.5, float(chances[own][order][good[-1]])) if len(good) else 1.1
    return judge


def judged_spans(texts: list[str | None], judge: ProposalJudge) -> list[list[dict]]:
    """All spans to report for each text, by start and kind."""
    results, asked = [], []
    for row, text in enumerate(texts):
        fixed = fixed_spans(text or "")
        results.append([(*span, True, 1.0) for span in fixed])
        taken = sorted((start, end) for _, start, end in fixed)
        at, covered_to = 0, 0
        for span in sorted(proposed_spans(text or ""), key=lambda s: s[1:]):
            while at < len(taken) and taken[at][0] < span[2]:
                covered_to, at = max(covered_to, taken[at][1]), at + 1
            if covered_to <= span[1]:
                asked.append((row, span, features(text, span)))
    if asked:
        chances = judge.probabilities(np.array([found for *_, found in asked]))
        best = sorted(zip(chances.tolist(), asked), key=lambda x: (x[1][0], -x[0], x[1][1]))
        kept: dict[int, list[tuple[int, int]]] = {}
        for chance, (row, span, _) in best:
            # Those kept are in order of place and do not overlap, so only the two neighbours can.
            others, place = kept.setdefault(row, []), span[1:]
            at = bisect(others, place)
            free = (at == 0 or others[at - 1][1] <= span[1]) and (at == len(others) or span[2] <= others[at][0])
            if chance >= judge.least[span[0]] and free:
                others.insert(at, place)
                results[row].append((*span, False, chance))
    names = ("kind", "start", "end", "fixed", "score")
    return [[dict(zip(names, s)) for s in sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))] for found in results]


def find_personal_data(docs: DataFrame, judge: ProposalJudge) -> DataFrame:
    """Add ``personal``: the spans of personal data in every whole ``text``, by place.

    Each has its kind, start and exclusive end in characters, whether a fixed
    pattern found it, and its score.  Null and empty texts have none; all rows and
    columns stay, but for an earlier column named ``personal``.
    """
    @F.pandas_udf(SPANS)
    def personal(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(judged_spans(texts.tolist(), judge))

    return docs.withColumn("personal", personal("text"))
