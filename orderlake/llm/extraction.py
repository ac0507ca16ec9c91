"""Main text of web pages by a linear-chain conditional random field.

A page is a sequence of leaf blocks: runs of text between block-level tags.  Each is
either part of the article or not, and neighbours tend to agree.  The features of a
block are its ancestors' tags, the words in their class and id with the letter groups
of these words, and the look of its text.  An ancestor that holds most of a page's text
has features of its own: a form around a whole page says nothing about its blocks, a
small one does.  Weights are learnt from labelled pages, and Viterbi finds the best
labelling of a page as a whole.
"""

from __future__ import annotations

import html
import random
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content isn't text of the page.
HIDDEN = "script|style|title|textarea|noscript|template|svg|iframe|select|button"
#: Those of them that a slash at the end of the tag leaves empty; the others hold raw text up to their end tag.
CLOSABLE = "template|svg|select|button"
#: Elements that end a run of text.
BLOCKS = frozenset((
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul").split())
#: Those of them that hold nothing, or the whole page: their names describe no block.
UNSTACKED = frozenset("html head body hr".split())
#: What a new element closes, and the element that it can't close them across.
CLOSES = {
    "li": (("li",), ("ul", "ol", "menu", "dir")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)), "tr": (("tr", "td", "th", "caption"), ("table",))}
CLOSES |= dict.fromkeys(("tbody", "thead", "tfoot"), (("tbody", "thead", "tfoot", "tr", "td", "th", "caption"), ("table",)))
#: An end tag other than one of a table part doesn't reach out of these.
CELLS = ("td", "th", "caption")
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?:{CLOSABLE})(?=[\s/])(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>"""
    rf"|<({HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+[^>]*)>?""", re.S | re.I)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_SPACE = re.compile(r"\s+")


@dataclass(eq=False)
class Holder:
    """A block-level element: its features, and those of them that no ancestor has."""

    tag: str
    parent: Holder | None
    features: tuple[str, ...]
    size: int = 0
    new: tuple[str, ...] = ()


@dataclass
class Block:
    text: str
    holder: Holder | None
    linked: int


@lru_cache(maxsize=1 << 14)
def holder_features(tag: str, attributes: str, parent: str) -> tuple[str, ...]:
    """The tag, the tag below that of the parent, the words of class, id, role and itemprop, and each four letters of these words."""
    words = {w.lower() for m in _NAMES.findall(attributes) for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", m)}
    grams = {f"~{f'^{w}$'[k:k + 4]}" for w in words for k in range(len(w) - 1)}
    return (f"<{tag}>", f"<{parent}><{tag}>", *sorted(f".{w}" for w in words), *sorted(grams))


def leaf_blocks(page: str) -> list[Block]:
    """The runs of text of a page in order, each with the element that holds it."""
    blocks: list[Block] = []
    holders: list[Holder] = []
    stack: list[Holder] = []
    places: dict[str, list[int]] = defaultdict(list)  # where in the stack each kind of element is open
    parts: list[str] = []
    linked, in_link, last = 0, False, 0

    def flush() -> None:
        nonlocal linked, parts
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            blocks.append(Block(text, stack[-1] if stack else None, linked))
            if stack:
                stack[-1].size += len(text)
        parts, linked = [], 0

    def innermost(tags: tuple[str, ...]) -> int:
        return max(places[t][-1] if places[t] else -1 for t in tags)

    def close(tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        """Close the outermost of ``tags`` that is open inside the innermost of ``within``."""
        least = innermost(within)
        found = [places[t][bisect_right(places[t], least)] for t in tags if places[t] and places[t][-1] > least]
        while found and len(stack) > min(found):
            places[stack.pop().tag].pop()

    for match in _TOKEN.finditer(page):
        if match.start() > last:
            parts.append(page[last:match.start()])
            linked += (match.start() - last) * in_link
        last = match.end()
        tag = (match[3] or "").lower()
        if tag == "a":
            in_link = not match[2]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            flush()
            in_link = False
            if match[2]:
                at = innermost((tag,))
                if at > (-1 if tag in CLOSES and tag != "li" or tag in ("table", "caption") else innermost(CELLS)):
                    while len(stack) > at:
                        places[stack.pop().tag].pop()
            elif tag not in UNSTACKED:
                if stack and stack[-1].tag == "p":
                    places[stack.pop().tag].pop()
                if tag in CLOSES:
                    close(*CLOSES[tag])
                parent = stack[-1] if stack else None
                holder = Holder(tag, parent, holder_features(tag, match[4] or "", parent.tag if parent else ""))
                places[tag].append(len(stack))
                stack.append(holder)
                holders.append(holder)
    parts.append(page[last:])
    flush()
    _tell_apart(holders, sum(len(b.text) for b in blocks))
    return blocks


def _tell_apart(holders: list[Holder], total: int) -> None:
    """Mark the features of elements with over half of the text, and drop those that an ancestor has."""
    for holder in reversed(holders):
        if holder.parent:
            holder.parent.size += holder.size
    trail: list[Holder] = []
    active: set[str] = set()
    for holder in holders:
        while trail and trail[-1] is not holder.parent:
            active.difference_update(trail.pop().new)
        features = tuple(f"wide{f}" for f in holder.features) if 2 * holder.size > total else holder.features
        holder.new = tuple(f for f in features if f not in active)
        active.update(holder.new)
        trail.append(holder)


def text_features(block: Block) -> list[str]:
    n = len(block.text)
    return [f"own<{block.holder.tag if block.holder else ''}>", f"length{min(6, n.bit_length() // 2)}",
            f"linked{4 * min(block.linked, n) // n}", f"stop{block.text[-1] in '.!?…:;'}", f"mark{block.text[0] in '©|»«•'}"]


@dataclass
class PageModel:
    """Weights of the features for label 1 against 0, and of each pair of neighbouring labels."""

    weights: dict[str, float]
    bias: float
    steps: np.ndarray

    def label(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of the whole sequence."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        get, best, back = self.weights.get, (0.0, 0.0), []
        above: dict[Holder | None, float] = {None: 0.0}
        for k, block in enumerate(blocks):
            score = self.bias + self._above(block.holder, above) + sum(get(f, 0.0) for f in text_features(block))
            if not k:
                best = (0.0, score)
                continue
            zero, one = best
            back.append((int(one + s10 > zero + s00), int(one + s11 > zero + s01)))
            best = (max(zero + s00, one + s10), max(zero + s01, one + s11) + score)
        labels = [int(best[1] > best[0])] if blocks else []
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]

    def _above(self, holder: Holder | None, known: dict[Holder | None, float]) -> float:
        """Weight of an element and its ancestors; ``known`` keeps those of the page so far."""
        trail = []
        while holder not in known:
            trail.append(holder)
            holder = holder.parent
        score = known[holder]
        for holder in reversed(trail):
            score += sum(self.weights.get(f, 0.0) for f in holder.new)
            known[holder] = score
        return score

    def extract(self, page: str | None) -> str:
        blocks = leaf_blocks(page or "")
        return "\n\n".join(b.text for b, label in zip(blocks, self.label(blocks)) if label)


def block_features(block: Block) -> list[str]:
    """All features of a block, its ancestors' included."""
    found, holder = text_features(block), block.holder
    while holder:
        found += holder.new
        holder = holder.parent
    return found


def fit(pages: list[tuple[list[Block], list[int]]], rounds: int = 150, penalty: float = 2e-4) -> PageModel:
    """Maximise the likelihood of the labels, by gradients from forward and backward sums."""
    pages = [p for p in pages if p[0]]
    n, longest = len(pages), max(len(b) for b, _ in pages)
    names: dict[str, int] = {}
    y, on = np.zeros((n, longest), int), np.zeros((n, longest), bool)
    places, features = [], []  # each feature of each block, and where the block stands
    for i, (blocks, labels) in enumerate(pages):
        for t, block in enumerate(blocks):
            own = [names.setdefault(f, len(names)) for f in block_features(block)]
            features += own
            places += [i * longest + t] * len(own)
        y[i, :len(labels)], on[i, :len(labels)] = labels, True
    places, features = np.array(places), np.array(features)
    weights, bias, steps = np.zeros(len(names)), 0.0, np.zeros((2, 2))
    speed, speed_bias, speed_steps = np.full(len(names), 1e-8), 1e-8, np.full((2, 2), 1e-8)
    pair_on = on[:, 1:]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & pair_on).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(rounds):
        scores = (np.bincount(places, weights[features], n * longest).reshape(n, longest) + bias) * on
        emit = np.stack([np.zeros((n, longest)), scores], -1)
        ahead, behind = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = emit[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(on[:, t, None], np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, 1) + emit[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(steps + (emit[:, t + 1] + behind[:, t + 1])[:, None], 2)
            behind[:, t] = np.where(on[:, t + 1, None], step, behind[:, t + 1])
        total = np.logaddexp.reduce(ahead[:, -1], 1)
        one = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * on
        pairs = np.exp(ahead[:, :-1, :, None] + steps + (emit + behind)[:, 1:, None] - total[:, None, None, None])
        missed = y * on - one
        slope = np.bincount(features, missed.ravel()[places], len(names)) / n - penalty * weights
        slope_steps = (seen - (pairs * pair_on[:, :, None, None]).sum((0, 1))) / n - penalty * steps
        speed += slope**2
        speed_bias += (missed.sum() / n)**2
        speed_steps += slope_steps**2
        weights += 0.2 * slope / np.sqrt(speed)
        bias += 0.2 * missed.sum() / n / np.sqrt(speed_bias)
        steps += 0.2 * slope_steps / np.sqrt(speed_steps)
    return PageModel({f: float(weights[k]) for f, k in names.items()}, float(bias), steps)


#: Names that page authors give to what is no part of an article, by kind.
AROUND = tuple("""
    nav navbar navigation menu topnav breadcrumb breadcrumbs pagination pager tabs
    header masthead topbar banner logo branding
    footer copyright colophon legal credits contentinfo complementary
    sidebar aside widget rail related recommended trending popular
    ad ads advert advertisement adsense sponsored sponsor promo promotion
    cookie cookies consent gdpr privacy notice alert popup modal overlay disclaimer
    search login signup subscribe newsletter register contact
    share sharing social follow tags
    comment comments commentlist reply replies respond discussion disqus feedback""".split())
#: Names of what holds an article, names that say nothing, and elements that are never part of one.
WITHIN = tuple("content article post entry story text main body blog news single prose copy document".split())
NEUTRAL = tuple("wrapper container inner outer row col column clearfix box block section group left right large grid panel active module".split())
APART = ("nav", "header", "footer", "aside", "form", "menu")
#: What the names of a layout say about the page rather than about their content.
LAYOUT = tuple("header-fixed footer-dark sidebar-left has-sidebar no-sidebar with-nav menu-open layout page site app home".split())


def labelled_pages(count: int = 1000, seed: int = 3) -> list[tuple[list[Block], list[int]]]:
    """Made-up pages for training: an article of random words among menus, notices and comments.

    Words of the article start with "x", by which the blocks are labelled; no feature
    looks at words.
    """
    draw, pages = random.Random(seed), []

    def words(first: str, low: int, high: int, stop: str = ".") -> str:
        return " ".join(first + "abcdefgh"[:draw.randint(1, 8)] for _ in range(draw.randint(low, high))) + stop * (draw.random() < 0.9)

    def named(stem: str) -> str:
        """Attributes with the stem as it is or as part of a longer name, among names that say nothing."""
        shape = draw.choice(("{}", "{}", "{}", "{}s", "site-{}", "{}-{n}", "{}_{n}", "{}{n}", "{n}-{}", "{}bar", "{}list", "{}-list", "{}area", "main-{}", "js-{}"))
        names = [shape.format(stem, n=draw.choice(NEUTRAL)), *draw.sample(NEUTRAL, draw.choice((0, 0, 1, 2)))]
        draw.shuffle(names)
        return draw.choice((' class="{}"', ' class="{}"', " id='{}'")).format(" ".join(names))

    def wrapped(tag: str, attributes: str, content: str) -> str:
        return f"<{tag}{attributes}>{content}</{tag}>"

    def aside() -> str:
        inner = draw.choice((
            lambda: "<ul>" + "".join(f"<li><a>{words('o', 1, 4, '')}</a></li>" for _ in range(draw.randint(2, 8))) + "</ul>",
            lambda: "".join(f"<p>{words('o', 3, 60)}</p>" for _ in range(draw.randint(1, 4))),
            lambda: words("o", 3, 20),
            lambda: "<h{0}>{1}</h{0}>".format(draw.choice("12334"), words("o", 1, 4, "")) + f"<p>{words('o', 3, 30)}</p>" * draw.randint(0, 2),
            lambda: "© " + words("o", 2, 9)))()
        if draw.random() < 0.35:
            return wrapped(draw.choice(APART), named(draw.choice(NEUTRAL)) * (draw.random() < 0.3), inner)
        stem = draw.choice(AROUND)
        if draw.random() < 0.2 and stem != "header":  # the header of an article holds its title
            stem = f"{draw.choice(WITHIN)}-{stem}"
        if "comment" in stem or "repl" in stem or draw.random() < 0.05:  # one element for each reader
            kind, item = draw.choice((("ol", "li"), ("ul", "li"), ("div", "div"), ("section", "article")))
            readers = (wrapped(item, named(draw.choice((stem, "user", "author"))) * (draw.random() < 0.5),
                               draw.choice(("{}", "<p>{}</p>", "<article><p>{}</p></article>")).format(words("o", 1, 60)))
                       for _ in range(draw.randint(1, 9)))
            return wrapped(kind, named(stem), "".join(readers))
        return wrapped(draw.choice(("div", "div", "div", "section", "ul")), named(stem), inner)

    def article() -> str:
        title = f"<h1>{words('x', 2, 12)}</h1>" * (draw.random() < 0.8)
        inner = title if draw.random() < 0.8 else wrapped(
            draw.choice(("header", "header", "div")), f' class="{draw.choice(WITHIN)}-header"' * (draw.random() < 0.7), title)
        for _ in range(draw.randint(1, 9)):
            kind = draw.random()
            inner += (f"<p>{words('x', 1, 120)}</p>" if kind < 0.65 else f"<h2>{words('x', 1, 6, '')}</h2>" if kind < 0.75 else
                      f"<ul><li>{words('x', 1, 20)}</li><li>{words('x', 1, 20)}</li></ul>" if kind < 0.83 else
                      f"<table><tr><td>{words('x', 1, 5, '')}</td><td>{words('x', 1, 5, '')}</td></tr></table>" if kind < 0.88 else
                      f"<blockquote>{words('x', 3, 40)}</blockquote>" if kind < 0.95 else f"<p><a>{words('x', 1, 9)}</a></p>")
            inner += aside() * (draw.random() < 0.05)
        inner += aside() * (draw.random() < 0.2)
        kind = draw.random()
        if kind < 0.1:
            return inner
        if kind < 0.15:
            return f"<table><tr><td>{aside()}</td><td>{inner}</td></tr></table>"
        if kind < 0.55:
            inner = wrapped(draw.choice(("article", "main")), named(draw.choice(WITHIN)) * (draw.random() < 0.4), inner)
        return inner if kind < 0.45 else wrapped(draw.choice(("div", "div", "section", "main")), named(draw.choice(WITHIN + NEUTRAL[:4])), inner)

    for _ in range(count):
        page = "".join(aside() for _ in range(draw.randint(0, 4))) + article() + "".join(aside() for _ in range(draw.randint(0, 4)))
        while draw.random() < 0.35:  # elements around the whole page
            names = " ".join(draw.sample(LAYOUT + NEUTRAL, draw.randint(1, 3)))
            page = wrapped(draw.choice(("div", "div", "form", "section")), f' class="{names}"', page)
        blocks = leaf_blocks(f"<html><body>{page}</body></html>")
        pages.append((blocks, [int(b.text[0] == "x") for b in blocks]))
    return pages


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return fit(labelled_pages())


def extract_main_text(pages: DataFrame, model: PageModel | None = None, id: str = "page_id", html: str = "html",
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """``page_id``, the columns of ``carry``, ``text`` and ``n_chars`` for each page.

    ``text`` is the article, its blocks parted by empty lines.  A null, empty or textless
    page gives an empty text.  Each input row gives one row; other columns are not read.
    """
    rows = pages.select(F.col(id).alias("page_id"), *carry, F.col(html).alias("_page"))
    kept = rows.drop("_page")
    schema = kept.select("*", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    shared = pages.sparkSession.sparkContext.broadcast(model or default_model())
    columns = kept.columns

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.extract(page) for page in batch.column("_page").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], schema.names)

    return rows.mapInArrow(extract, schema)
