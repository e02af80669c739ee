"""Main text of web pages, by a linear-chain conditional random field over their blocks.

A page is read as the sequence of its leaf blocks. Each block has features of
its ancestors' tags and class names and of its text; whether the block before
it belongs to the main text matters too. Weights come from labelled pages,
and the Viterbi path labels the blocks of a page together.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from html import unescape

import numpy as np
from pyspark.sql import DataFrame, functions as F, types as T

from emporia.llm.batches import append_columns
from emporia.llm.sample_pages import MARK, labelled_pages

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][\w:-]*+)([^>]*+)>|<[!?/][^>]*+>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements that hold no markup and no text of the page; they end at the first closing tag of their name.
RAW = frozenset("script style title textarea iframe".split())
#: Other elements whose content is not text of the page.
HIDDEN = frozenset("noscript template select button svg canvas object annotation annotation-xml".split())
#: Elements that do not end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img "
    "math merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup "
    "mtable mtd mtext mtr munder munderover semantics".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another one of them begins.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


def parts(tag: re.Match) -> tuple[str, str, str]:
    """The slash of a closing tag, the name in lower case and the attributes; empty for comments and declarations."""
    closing, name, attributes = tag.group(1, 2, 3) if tag.group(2) else tag.group(4, 5, 6)
    return closing or "", (name or "").lower(), attributes or ""


def raw_end(html: str, name: str, at: int) -> int:
    """Where a raw element ends whose content begins at ``at``.

    Without a closing tag, code runs to the end of the page; other elements
    are taken to be empty, so that the text after them is kept.
    """
    end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
    return end.end() if end else len(html) if name in ("script", "style") else at


def hidden_ends(html: str) -> dict[int, int]:
    """Where each hidden element ends, by the end of its opening tag.

    Elements that end without a closing tag of their own are left out: nobody
    can tell which of the text after them they were meant to hold.
    """
    ends: dict[int, int] = {}
    stack: list[tuple[str, int]] = []
    at = 0
    while tag := TAG.search(html, at):
        at = tag.end()
        closing, name, attributes = parts(tag)
        if name in RAW and not closing:
            at = raw_end(html, name, at)
        elif closing:
            if any(n == name for n, _ in stack):
                while (last := stack.pop())[0] != name:
                    pass
                if name in HIDDEN:
                    ends[last[1]] = at
        elif name and name not in INLINE and name not in EMPTY and not (name == "svg" and attributes.endswith("/")):
            if name in ("button", "select"):  # these cannot hold one another, so an open one has ended
                stack = [x for x in stack if x[0] != name]
            stack.append((name, at))
    return ends


def blocks(html: str | None) -> list[tuple[tuple[str, ...], str, float]]:
    """Ancestor features, text and share of linked text of each leaf block, in page order.

    Character references are decoded, white space becomes single spaces, and
    blocks without text are left out.
    """
    html = html or ""
    found: list[tuple[tuple[str, ...], str, float]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    linked, links, at = 0, 0, 0
    ends: dict[int, int] | None = None

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            found.append((tuple(dict.fromkeys(n for _, names in stack for n in names)), text, min(linked / len(text), 1.0)))
        pieces.clear()
        linked = 0

    while True:
        tag = TAG.search(html, at)
        text = html[at:tag.start() if tag else len(html)]
        if text:
            pieces.append(text)
            linked += len(text) if links else 0
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = parts(tag)
        if not name:
            continue
        if name in RAW:
            at = at if closing else raw_end(html, name, at)
        elif name in HIDDEN:
            if not closing:
                ends = hidden_ends(html) if ends is None else ends
                at = ends.get(at, at)
        elif name in INLINE:
            links = max(links + (-1 if closing else 1), 0) if name == "a" else links
        else:
            close_block()
            if closing:
                if any(n == name for n, _ in stack):
                    while stack.pop()[0] != name:
                        pass
            elif name not in EMPTY:
                if stack and stack[-1][0] in SIBLINGS.get(name, ()):
                    stack.pop()
                named = re.findall(r"[a-z]+", " ".join(NAMES.findall(attributes)).lower()) if "=" in attributes else []
                stack.append((name, (f"tag:{name}", *[f"name:{n}" for n in named])))
    close_block()
    return found


def text_features(text: str, linked: float) -> tuple[str, ...]:
    return (
        f"words:{min((text.count(' ') + 1).bit_length(), 7)}", f"linked:{round(linked * 3)}",
        "copyright" if "©" in text else "", "sentence" if text[-1] in ".!?:\"”" else "", "any")


class ChainModel:
    """Weights of features for main-text blocks, and of the steps between labels."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray) -> None:
        self.weights, self.steps = weights, steps.tolist()
        self.known: dict[tuple[str, ...], float] = {}

    def weigh(self, features: tuple[str, ...]) -> float:
        if features not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[features] = sum(self.weights.get(f, 0.0) for f in features)
        return self.known[features]

    def main_text(self, html: str | None) -> str:
        """The blocks that the best label sequence calls main text, joined by spaces."""
        page = blocks(html)
        (stay_out, enter), (leave, stay_in) = self.steps
        out, inside, back = 0.0, 0.0, []
        for ancestors, text, linked in page:
            weight = self.weigh(ancestors) + self.weigh(text_features(text, linked))
            back.append((inside + leave > out + stay_out, inside + stay_in > out + enter))
            out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in) + weight
        label, chosen = inside > out, []
        for (_, text, _), before in zip(reversed(page), reversed(back), strict=True):
            if label:
                chosen.append(text)
            label = before[label]
        return " ".join(reversed(chosen))


def train(pages: Sequence[str], rounds: int = 300, rate: float = 0.1, ridge: float = 1e-3) -> ChainModel:
    """Fit a chain model to pages whose main-text blocks begin with ``MARK``, by gradient ascent on the likelihood.

    Expected feature counts come from the forward and backward sums, which
    run over all pages side by side.
    """
    read = [[(x + text_features(t.lstrip(MARK), share), t.startswith(MARK)) for x, t, share in blocks(p)] for p in pages]
    read = [p for p in read if p]
    names = sorted({f for p in read for x, _ in p for f in x})
    index = {f: i for i, f in enumerate(names)}
    n, longest = len(read), max(map(len, read))
    x, y, there = np.zeros((n, longest, len(names))), np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, page in enumerate(read):
        for j, (features, label) in enumerate(page):
            x[i, j, [index[f] for f in features]] = 1
            y[i, j], there[i, j] = label, True
    both = there[:, 1:] & there[:, :-1]
    seen_steps = np.array([[(both & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    parameters = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, rounds + 1):
        weights, steps = parameters[:-4], parameters[-4:].reshape(2, 2)
        scores = np.stack([np.zeros((n, longest)), x @ weights], axis=2)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, longest):
            moved = np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1) + scores[:, t]
            forward[:, t] = np.where(there[:, t, None], moved, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            moved = np.logaddexp.reduce(steps + (scores[:, t + 1] + backward[:, t + 1])[:, None], axis=2)
            backward[:, t] = np.where(there[:, t + 1, None], moved, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        inside = np.where(there, np.exp(forward[..., 1] + backward[..., 1] - total[:, None]), 0)
        expected = np.exp(forward[:, :-1, :, None] + steps + (scores + backward)[:, 1:, None] - total[:, None, None, None])
        gradient = np.concatenate([np.einsum("ntf,nt->f", x, y * there - inside), (seen_steps - (expected * both[..., None, None]).sum((0, 1))).ravel()]) / n
        gradient -= ridge * parameters
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ChainModel(dict(zip(names, parameters[:-4].tolist(), strict=True)), parameters[-4:].reshape(2, 2))


def extract_text(pages: DataFrame, html: str = "html", text: str = "text", training_pages: Sequence[str] | None = None) -> DataFrame:
    """``pages`` with the main ``text`` of each whole page instead of its markup; null and empty pages give empty texts."""
    model = train(labelled_pages() if training_pages is None else training_pages)

    return append_columns(pages, [html], {text: T.StringType()}, lambda: lambda values: [[model.main_text(v) for v in values]], drop=(html,))


def main_texts(pages: DataFrame) -> DataFrame:
    """Address, main text and number of characters of every page."""
    return extract_text(pages.select("page_id", "url", "html")).withColumn("n_chars", F.char_length("text").cast("long"))
