"""Finding credentials in texts, with a random forest that removes false alarms."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Forms of findings, by how surely the form alone shows a secret.
PLAIN, ASSIGNED, BEARER, URL, KEY = range(5)
#: A long run of key characters; it may be a secret if it holds a digit and is no longer than
#: the longest private keys. Longer runs are embedded files.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-]{16,}={0,2}")
LONGEST = 16_384
#: Names that credentials are assigned to, and a part of each by which texts without any are skipped.
SECRET_NAME = (
    r"(?:token(?!i[sz])|secret(?!ar)|passw|passphrase|passcode|(?<![a-z])pass(?![a-z])|pwd|api[_\- ]?key|access[_\- ]?key"
    r"|auth(?!or(?!i[sz]))|credential|(?:private|signing|encryption)[_\- ]?key)"
)
NAME_PARTS = ("token", "secret", "pass", "pwd", "key", "auth", "credential")
#: An assigned value ends with its quotes or tag; without any, before white space or the next assignment.
VALUE = (
    r"""(?:\\"([^"\\\n]+)|(?:\"""|"(?!"))((?:[^"\\\n]|\\.)+)|(?:\'\'\'|'(?!'))((?:[^'\\\n]|\\.)+)|`([^`\n]+)"""
    r"""|((?![\\"'`])(?:(?![;,&][\w.\-]{1,40}=)\S)+))"""
)
ASSIGNMENT = re.compile(
    SECRET_NAME + r"""[\w.\-]{0,40}(?:[\\"'`\])]{0,4}\s{0,9}(?:=>|:=|={1,3}|:(?!:|//))\s{0,9}(?:(?:basic|bearer|digest|token)\s{1,9})?"""
    + VALUE + r"|>([^<>\n]+)</)",
    re.IGNORECASE,
)
BEARER_TOKEN = re.compile(r"\bbearer\s{1,9}([\w.~+/\-]{8,}=*)", re.IGNORECASE)
#: The password in scheme://user:password@host; a port before a query is none.
URL_PASSWORD = re.compile(r"""://[^\s/:@"'<>]*:(?!\d{1,5}[?#])([^\s/"'<>]+)@""")
#: A private key up to its last line, or as far as its lines go where the text breaks off.
PRIVATE_KEY = re.compile(
    r"(-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*(?:-{1,4}[^-]+)*-----END [A-Z0-9 ]{0,40}-----|(?:(?:\s|\\[nr])*[A-Za-z0-9+/=]{32,})*(?:(?:\s|\\[nr])*[A-Za-z0-9+/=]+\Z)?))"
)
#: Keys that providers mark by how they begin.
PROVIDER_KEY = re.compile(
    r"(?<![A-Za-z0-9])((?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|gh[oprsu]_[A-Za-z0-9]{20,}|github_pat_\w{20,}|glpat-[\w\-]{16,}"
    r"|[prs]k_(?:live|test)_[A-Za-z0-9]{10,}|sk-[\w\-]{20,}|xox[abeoprs]-[\w\-]{10,}|AIza[\w\-]{35}|ya29\.[\w\-]{20,}"
    r"|SG\.[\w\-]{16,}\.[\w\-]{16,}|npm_[A-Za-z0-9]{30,}|pypi-[\w\-]{16,}|hf_[A-Za-z0-9]{30,}|eyJ[\w\-]{8,}\.[\w\-]{8,}\.[\w\-]*)"
)
#: Values that stand for a secret or fetch one: templates, dots and stars, types, calls and attributes.
STAND_IN = re.compile(
    r"[<{$%\[(].*|[*.xX•_\-]+|(?:none|null|nil|undefined|true|false|str|string|int|bytes|any|text|optional|required)\b\W*"
    r"|(?:self|this|os|env|process|config|settings|request|args)\..*|[\w.]+[(\[].*",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"[\w.\-]*(?:" + SECRET_NAME + "|bearer)", re.IGNORECASE)
PASSWORD_BEFORE = re.compile(r"""(?:pass|pwd)[\w.\-]*[^\w]*$""", re.IGNORECASE)
DIGIT, WORD, LETTERS = re.compile(r"\d"), re.compile(r"[^\W\d_]+"), re.compile(r"[a-z]{4,}")
#: Characters before and after a candidate in which neighbouring words are looked for.
NEAR = 60
MASK = "[secret]"
#: Parts in which the findings of one form are sampled.
SAMPLE_PARTS = 16


@dataclass
class Finding:
    """A possible secret in its surroundings."""

    start: int
    value: str
    before: str
    after: str
    path: str
    form: int = PLAIN


def _spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, end and form of whatever may be a secret; earlier ones count where they overlap."""
    low = text.lower()
    if "PRIVATE KEY" in text:
        yield from ((*m.span(1), KEY) for m in PRIVATE_KEY.finditer(text))
    if any(part in low for part in NAME_PARTS):
        for m in ASSIGNMENT.finditer(text):
            start, end = m.span(m.lastindex)
            if m.lastindex == 5:  # without quotes, what closes a sentence or bracket is no part of it
                end = start + len(m[5].rstrip(""".,;)]}>"'`\\"""))
            if start < end:
                yield start, end, ASSIGNED
    if "://" in text:
        yield from ((*m.span(1), URL) for m in URL_PASSWORD.finditer(text))
    yield from ((*m.span(1), KEY) for m in PROVIDER_KEY.finditer(text))
    if "bearer" in low:
        yield from ((*m.span(1), BEARER) for m in BEARER_TOKEN.finditer(text))
    yield from ((*m.span(), PLAIN) for m in CANDIDATE.finditer(text) if _may_be_key(m[0]))


def _may_be_key(run: str) -> bool:
    return len(run) <= LONGEST and bool(DIGIT.search(run))


def findings_in(text: str, path: str | None) -> Iterator[Finding]:
    """Private keys, values assigned to names of credentials, passwords in URLs, keys of
    known providers, bearer tokens, and other long runs of key characters with a digit.

    The name of a credential may go on for 40 characters after its telling word."""
    found: list[tuple[int, int, int]] = []
    for span in _spans(text):
        at = bisect(found, span)
        if (at == 0 or found[at - 1][1] <= span[0]) and (at == len(found) or span[1] <= found[at][0]):
            found.insert(at, span)
    for start, end, form in found:
        yield Finding(start, text[start:end], text[max(0, start - NEAR) : start], text[end : end + NEAR], path or "", form)


def rule_label(finding: Finding) -> bool:
    """A first label for corpora without reviewed findings.

    Private keys, keys of known providers and passwords are secrets, and so are bearer
    tokens and values assigned to other names of credentials unless they are numbers,
    words or sentences. What only stands for a secret, and runs elsewhere, are false alarms.
    """
    value, form = finding.value, finding.form
    if form in (PLAIN, KEY):
        return form == KEY
    if STAND_IN.fullmatch(value):
        return False
    if form == URL or form == ASSIGNED and PASSWORD_BEFORE.search(finding.before):
        return True
    mixed = any(map(str.isalpha, value)) and not value.isalpha()
    return not re.search(r"\s", value) and len(set(value)) > 4 and (mixed and bool(DIGIT.search(value)) or len(value) >= 16 and not value.isdigit())


def without_name(finding: Finding) -> Finding | None:
    """The same value as it would be found without the name that shows what it is; None if it would not be."""
    if finding.form not in (ASSIGNED, BEARER) or not CANDIDATE.fullmatch(finding.value) or not _may_be_key(finding.value):
        return None
    names = list(NAMED.finditer(finding.before))
    return replace(finding, form=PLAIN, before=finding.before[: names[-1].start()] if names else "")


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def _neighbours(finding: Finding) -> tuple[str, str, str]:
    before, after = WORD.findall(finding.before.lower()), WORD.findall(finding.after.lower())
    return "path " + finding.path.rpartition("/")[0 if "/" in finding.path else 2], "before " + (before or [""])[-1], "after " + (after or [""])[0]


@dataclass
class SecretForest:
    """Decision trees on features of findings; each tree is a table of nodes."""

    trees: list[np.ndarray]
    dictionary: frozenset[str]
    rates: dict[str, float]
    usual: float

    def features(self, findings: list[Finding]) -> np.ndarray:
        """Form, length, transitions between kinds of characters, share of dictionary words,
        and how often findings with this path, word before and word after were secrets."""
        rows = []
        for f in findings:
            kinds = [_kind(c) for c in f.value]
            moves = Counter(zip(kinds, kinds[1:]))
            known = sum(len(w) for w in LETTERS.findall(f.value.lower()) if w in self.dictionary)
            rates = [self.rates.get(n, self.usual) for n in _neighbours(f)]
            transitions = [moves[a, b] / max(1, len(kinds) - 1) for a in range(4) for b in range(4)]
            rows.append([f.form, len(f.value), len(set(f.value)), known / len(f.value), *rates, *transitions])
        return np.array(rows, float).reshape(len(rows), 23)

    def scores(self, findings: list[Finding]) -> np.ndarray:
        """The mean share of secrets in the leaves that each finding falls into."""
        x, total = self.features(findings), np.zeros(len(findings))
        for tree in self.trees:
            node = np.zeros(len(x), int)
            while True:
                feature = tree[node, 0].astype(int)
                inner = np.flatnonzero(feature >= 0)
                if not len(inner):
                    break
                right = x[inner, feature[inner]] > tree[node[inner], 1]
                node[inner] = tree[node[inner], 2 + right].astype(int)
            total += tree[node, 4]
        return total / max(1, len(self.trees))


def _grow(x: np.ndarray, y: np.ndarray, draw: np.random.Generator, depth: int) -> np.ndarray:
    """One tree: per node its feature (-1 in a leaf), threshold, two children and share of secrets."""
    nodes: list[list[float]] = []

    def split(rows: np.ndarray, depth: int) -> int:
        at, share = len(nodes), float(y[rows].mean()) if len(rows) else 0.0
        nodes.append([-1, 0, 0, 0, share])
        best = (share * (1 - share) * len(rows) - 1e-9, None, None)
        if depth and len(rows) >= 4 and 0 < share < 1:
            for feature in draw.choice(x.shape[1], 6, replace=False):
                column = x[rows, feature]
                for cut in np.unique(np.quantile(column, draw.random(8))):
                    right = column > cut
                    sides = (y[rows[right]], y[rows[~right]])
                    left_over = sum(s.mean() * (1 - s.mean()) * len(s) for s in sides if len(s))
                    if left_over < best[0] and all(map(len, sides)):
                        best = (left_over, feature, cut)
        if best[1] is not None:
            right = x[rows, best[1]] > best[2]
            children = split(rows[~right], depth - 1), split(rows[right], depth - 1)
            nodes[at][:4] = [best[1], best[2], *children]
        return at

    split(draw.integers(0, len(x), len(x)), depth)
    return np.array(nodes)


def train_forest(findings: list[Finding], is_secret: np.ndarray, trees: int = 30, depth: int = 8, seed: int = 0) -> SecretForest:
    """Learns from labelled findings. Without any, everything found is a secret.

    A value with the name of a credential is learned from twice, with its name and without
    it. So the forest also tells by the value and the words around it whether a run without
    a name is a secret, even where labels come from a rule that only goes by names.
    """
    if not findings:
        return SecretForest([np.array([[-1, 0, 0, 0, 1.0]])], frozenset(), {}, 1.0)
    nameless = [(bare, label) for f, label in zip(findings, is_secret) if (bare := without_name(f))]
    findings = findings + [f for f, _ in nameless]
    is_secret = np.array([*is_secret, *(label for _, label in nameless)], bool)
    texts = Counter(w for f in findings for w in set(LETTERS.findall(f"{f.before} {f.after}".lower())))
    dictionary = frozenset(w for w, n in texts.items() if n > 1)
    seen = defaultdict(list)
    for finding, label in zip(findings, is_secret):
        for name in _neighbours(finding):
            seen[name].append(label)
    usual = float(np.mean(is_secret))
    # rare neighbours tell little: their rates are drawn towards the usual one
    rates = {name: (sum(labels) + 5 * usual) / (len(labels) + 5) for name, labels in seen.items() if len(labels) > 1}
    forest, draw = SecretForest([], dictionary, rates, usual), np.random.default_rng(seed)
    x, y = forest.features(findings), np.asarray(is_secret, float)
    forest.trees = [_grow(x, y, draw, depth) for _ in range(trees)]
    return forest


def train_on_rules(docs: DataFrame, most: int = 3000, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> SecretForest:
    """A forest from about ``most`` findings of each form, labelled by ``rule_label``.

    A hash of a finding and its surroundings chooses them. Repeated findings count once, so
    that copies of a document do not fill the sample, and rare forms are not crowded out.
    Values of over ``LONGEST`` characters are not learned from. With reviewed findings at
    hand, pass those to ``train_forest`` instead.
    """
    columns = ["value", "before", "after", "path", "form"]

    def sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(f.value, f.before, f.after, f.path, f.form) for text, path in zip(frame["text"], frame["path"]) for f in findings_in(text, path) if len(f.value) <= LONGEST]
            yield pd.DataFrame(rows, columns=columns)

    found = _rows(docs, id_col, text_col, path_col).select("text", "path").mapInPandas(sample, "value string, before string, after string, path string, form int")
    found = found.dropDuplicates(columns).withColumn("hash", F.xxhash64(*columns))
    # each form is drawn in parts, so that no task sorts all findings of a common one
    part = Window.partitionBy("form", F.pmod("hash", F.lit(SAMPLE_PARTS))).orderBy("hash", *columns)
    chosen = found.withColumn("n", F.row_number().over(part)).where(F.col("n") <= -(-most // SAMPLE_PARTS)).toPandas().sort_values(["hash", *columns])
    findings = [Finding(0, *row) for row in chosen[columns].itertuples(index=False)]
    return train_forest(findings, np.array([rule_label(f) for f in findings], bool))


def _rows(docs: DataFrame, id_col: str, text_col: str, path_col: str | None) -> DataFrame:
    path = F.col(path_col).cast("string") if path_col else F.lit("")
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(path, F.lit("")).alias("path"))


def find_secrets(docs: DataFrame, forest: SecretForest, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """``doc_id, start long, length int, value_sha256, score double, secret boolean``.

    One row for each possible secret in the whole texts; ``start`` counts characters from
    0. ``secret`` is false for what the forest takes for a false alarm. The values are
    given as digests only. Null and empty texts have no findings; ids, null or not, are
    passed on; repeated rows repeat their findings.
    """
    sent = docs.sparkSession.sparkContext.broadcast(forest)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(n, f) for n, (text, path) in enumerate(zip(batch.column(1), batch.column(2))) for f in findings_in(text.as_py(), path.as_py())]
            scores = sent.value.scores([f for _, f in found])
            columns = [
                batch.column(0).take(pa.array([n for n, _ in found], pa.int64())),
                pa.array([f.start for _, f in found], pa.int64()),
                pa.array([len(f.value) for _, f in found], pa.int32()),
                pa.array([hashlib.sha256(f.value.encode()).hexdigest() for _, f in found], pa.string()),
                pa.array(scores, pa.float64()),
                pa.array(scores >= 0.5, pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "value_sha256", "score", "secret"])

    rows = _rows(docs, id_col, text_col, path_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, start long, length int, value_sha256 string, score double, secret boolean")


def mask_secrets(docs: DataFrame, forest: SecretForest, text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """The rows of ``docs`` with every secret in the text replaced by ``[secret]``.

    All rows, columns and other text stay as they are, null texts included.
    """
    sent = docs.sparkSession.sparkContext.broadcast(forest)

    def masked(text: str | None, path: str | None) -> str | None:
        found = list(findings_in(text or "", path))
        if not found:
            return text
        parts, end = [], 0
        for finding, score in zip(found, sent.value.scores(found)):
            if score >= 0.5:
                parts += [text[end : finding.start], MASK]
                end = finding.start + len(finding.value)
        return "".join([*parts, text[end:]])

    @F.pandas_udf("string")
    def mask(texts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([masked(None if t is None or t != t else t, p) for t, p in zip(texts, paths)], dtype=object)

    path = F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    return docs.withColumn(text_col, mask(F.col(text_col), path))
