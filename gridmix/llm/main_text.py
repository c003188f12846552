"""Main text of web pages: boosted trees over the page's block elements.

Each block element is described by its text density, links, depth, siblings and the
words in its tag, class and id. Boosted trees say how likely it belongs to the
article. The decision is taken for whole subtrees from the top: a block is kept or
dropped with all it holds, or its children are decided one by one, whichever fits the
trees' verdicts best. So a kept block never stands in a dropped one.
"""

from __future__ import annotations

import html as markup
import random
import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.llm.boosting import BoostedTrees, fit_trees

# Elements that start a line of their own; all others, unknown ones too, stand within a line.
BLOCKS = frozenset("""html head title body address article aside blockquote caption center col colgroup dd details dialog dir div dl dt fieldset
    figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav noframes ol optgroup option p pre
    search section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SILENT = frozenset("head title script style template noscript svg iframe object select textarea button".split())
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
CLOSED_BY_SAME = frozenset("p li dt dd tr td th option".split())
# Words in tags, classes, ids and roles that tell what a block is for.
HINTS = {
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs tabs toc pagination pager",
    "edge": "header footer masthead banner topbar bottom copyright colophon",
    "side": "aside sidebar side widget related recommended popular trending teaser more rail",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion",
    "notice": "cookie cookies consent notice alert popup modal overlay gdpr newsletter subscribe signup paywall",
    "comment": "comment comments reply replies discussion disqus respond responses",
    "form": "form search login share social toolbar",
    "article": "article main content post entry story body text page",
}
HINT_OF = {word: i for i, words in enumerate(HINTS.values()) for word in words.split()}
GROUP_CHARS = 500_000
PRACTICE_PAGES, SAMPLE_PAGES, SAMPLE_CHARS = 500, 300, 60_000


class PageTree(HTMLParser):
    """Block elements of a page in order, with the text that stands directly in each.

    ``texts`` holds (element, block number, text); a new number starts wherever a block
    element opens or closes. Unclosed tags end with their parent, an unclosed head where
    something begins that cannot stand in it.
    """

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.hints, self.keep = [-1], ["page"], [np.zeros(len(HINTS))], [None]
        self.texts: list[tuple[int, int, str]] = []
        self.links, self.open, self.silent, self.block, self.link = [0], [("page", 0)], 0, 0, 0
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            for name in ("title", "head"):
                if any(name == t for t, _ in self.open):
                    self._close(name)
        elif self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._close("head")
        inline = tag not in BLOCKS or self.silent > 0
        if not inline:
            self._end_implied(tag)
        if inline:
            self.link += tag == "a"
            if tag == "br":
                self.handle_data(" ")
        else:
            self.block += 1
        if tag in VOID:
            return
        if inline:
            self.open.append((tag, self.open[-1][1]))
            self.silent += tag in SILENT
            return
        named = dict(attrs)
        words = re.findall(r"[a-z]+", " ".join([tag, *(str(named.get(k) or "") for k in ("class", "id", "role"))]).lower())
        hints = np.zeros(len(HINTS))
        hints[[HINT_OF[w] for w in words if w in HINT_OF and w != "body"]] = 1
        self.parents.append(self.open[-1][1]), self.tags.append(tag), self.hints.append(hints), self.links.append(0)
        self.keep.append(named.get("data-practice", self.keep[self.open[-1][1]]))
        self.open.append((tag, len(self.tags) - 1))
        self.silent += tag in SILENT

    def _end_implied(self, tag):
        names = [t for t, _ in self.open]
        if "p" in names:
            self._close("p")
        elif tag in CLOSED_BY_SAME and tag in names:
            since = names[len(names) - 1 - names[::-1].index(tag):]
            if not {"ul", "ol", "dl", "table"} & set(since):
                self._close(tag)

    def _close(self, tag):
        while self.open[-1][0] != "page":
            name, _ = self.open.pop()
            self.silent -= name in SILENT
            self.link -= name == "a"
            if name == tag:
                break

    def handle_endtag(self, tag):
        if tag in BLOCKS and not self.silent:
            self.block += 1
        if any(name == tag for name, _ in self.open):
            self._close(tag)

    def handle_data(self, data):
        if self.open[-1][0] == "head" and data.strip():
            self._close("head")
        if not self.silent:
            at = self.open[-1][1]
            self.texts.append((at, self.block, data))
            if self.link > 0:
                self.links[at] += len(data.strip())


def block_features(tree: PageTree) -> tuple[np.ndarray, np.ndarray]:
    """Features of every block element, and the characters directly in it."""
    n = len(tree.tags)
    parent = np.array(tree.parents)
    own, stops = np.zeros(n), np.zeros(n)
    for at, _, text in tree.texts:
        own[at] += len(text.strip())
        stops[at] += text.count(".") + text.count(",")
    links, depth, size = np.array(tree.links, float), np.zeros(n), np.ones(n)
    paragraphs, items = np.array([t == "p" for t in tree.tags], float), np.array([t == "li" for t in tree.tags], float)
    inside = np.stack([own, stops, links, size, paragraphs, items], axis=1)
    for i in range(n - 1, 0, -1):
        inside[parent[i]] += inside[i]
    same, place, around = {}, np.zeros(n), np.array(tree.hints)
    for i in range(1, n):
        around[i] = np.maximum(around[i], around[parent[i]] * 0.5)
        depth[i] = depth[parent[i]] + 1
        same[parent[i]] = place[i] = same.get(parent[i], 0) + 1
    chars, dots, linked, blocks, paras, lis = inside.T
    siblings = np.array([same.get(p, 1) for p in parent])
    heading = np.array([re.fullmatch("h[1-6]", t) is not None for t in tree.tags], float)
    return np.column_stack([
        np.log1p(chars), np.log1p(own), np.log1p(chars / blocks), dots / (chars + 1), linked / (chars + 1), depth, np.log1p(siblings), place / siblings,
        chars / (chars[np.maximum(parent, 0)] + 1), paras / blocks, lis / blocks, paragraphs, heading, np.array(tree.hints), around]), own


def kept_blocks(parent: list[int], own: np.ndarray, log_odds: np.ndarray) -> list[bool]:
    """Which block elements belong to the article, decided for whole subtrees from the top."""
    gains = np.clip(log_odds, -4, 4) * (0.2 + np.log1p(own))
    gain, whole, split, n = gains.tolist(), gains.tolist(), (np.abs(gains) * (own > 0) - 0.5).tolist(), len(gains)
    for i in range(n - 1, 0, -1):
        whole[parent[i]] += whole[i]
        split[parent[i]] += max(abs(whole[i]), split[i])
    kept, decided = [False] * n, [False] * n
    for i in range(n):
        if i and decided[parent[i]]:
            kept[i], decided[i] = kept[parent[i]], True
        else:
            decided[i] = abs(whole[i]) >= split[i]
            kept[i] = whole[i] > 0 if decided[i] else gain[i] > 0 and own[i] > 0
    return kept


def _article(tree: PageTree, kept: list[bool]) -> str:
    """Text of the kept blocks in page order, one line for each, white space reduced to single spaces."""
    lines = {}
    for at, block, text in tree.texts:
        if kept[at]:
            lines.setdefault(block, []).append(text)
    return "\n".join(line for line in (" ".join("".join(x).split()) for x in lines.values()) if line)


def main_texts(pages: Iterable[str | None], model: BoostedTrees) -> Iterator[str]:
    """Main text of each page. The trees judge the blocks of about ``GROUP_CHARS`` of pages at once."""
    group, chars = [], 0
    for page in pages:
        group.append(PageTree(page or ""))
        chars += len(page or "")
        if chars >= GROUP_CHARS:
            yield from _judged(group, model)
            group, chars = [], 0
    if group:
        yield from _judged(group, model)


def _judged(trees: list[PageTree], model: BoostedTrees) -> Iterator[str]:
    features, own = zip(*map(block_features, trees))
    log_odds = np.split(model.log_odds(np.concatenate(features)), np.cumsum([len(x) for x in own])[:-1])
    for tree, chars, odds in zip(trees, own, log_odds):
        yield _article(tree, kept_blocks(tree.parents, chars, odds))


def _practice_page(draw: random.Random, long: list[str], short: list[str]) -> str:
    """A page of known make-up from given pieces of text, in one of many layouts."""
    def piece(words, n):
        return [markup.escape(draw.choice(words)) for _ in range(n)]

    def block(kind, body, keep="0"):
        names = HINTS[kind].split()
        tag = {"menu": "nav", "side": "aside", "article": "article", "edge": draw.choice(["header", "footer"]), "form": "form"}.get(kind, "section")
        named = draw.random()
        tag, name = (tag, "") if named < 0.4 else ("div", f' {draw.choice(["class", "id"])}="{draw.choice(names)}"') if named < 0.9 else ("div", "")
        return f'<{tag}{name} data-practice="{keep}">{body}</{tag}>'

    def menu():
        return "<ul>" + "".join(f'<li><a href="#">{x}</a></li>' for x in piece(short, draw.randint(3, 12))) + "</ul>"

    def extras(n):
        made = []
        for kind in draw.choices(["menu", "edge", "side", "advert", "notice", "form", "comment"], k=n):
            if kind in ("menu", "form") or draw.random() < 0.3:
                made.append(block(kind, menu()))
            else:
                form = draw.choice(["<p>{}</p>", "<div>{}</div>", "{} "])
                made.append(block(kind, "".join(form.format(x) for x in piece(long if kind == "comment" or draw.random() < 0.2 else short, draw.randint(1, 4)))))
        return made

    body = [f"<h1>{piece(short, 1)[0]}</h1>"] + [
        draw.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "<blockquote>{}</blockquote>", "<h2>{}</h2>", "<ul><li>{}</li></ul>"]).format(x)
        for x in piece(long + short, draw.randint(1, 14))]
    if draw.random() < 0.4:
        body.insert(draw.randint(1, len(body)), extras(1)[0])
    parts = extras(draw.randint(1, 4)) + [block("article", "".join(body), "1")] + extras(draw.randint(1, 4))
    page = "".join(parts)
    return f"<html><body>{'<div>' + page + '</div>' if draw.random() < 0.4 else page}</body></html>"


def train_main_text(pages: DataFrame) -> BoostedTrees:
    """Fit the trees on practice pages made from the texts of a sample of ``html``.

    The sample has at most ``SAMPLE_PAGES`` pages of at most ``SAMPLE_CHARS`` characters,
    chosen by hash. Its pieces of text are set into layouts whose parts are known.
    Only pages in the lowest part of the hash range, a few times the sample, are sorted,
    so what tasks send for it does not grow with the table.
    """
    chance = F.xxhash64("page_id", "html")
    # The factor is just under 2**64, so that the bound fits a long.
    lowest = min(1.0, 4 * SAMPLE_PAGES / max(1, pages.count()))
    sample = (pages.where(F.length("html") <= SAMPLE_CHARS).where(chance <= int((lowest - 0.5) * (2**64 - 2048)))
              .select("html").orderBy(chance).limit(SAMPLE_PAGES).collect())
    pieces = sorted({" ".join(text.split()) for row in sample for _, _, text in PageTree(row.html).texts} - {""})
    long, short = [x for x in pieces if len(x) > 80] or ["A sentence, long enough to stand for a paragraph of running text in an article, with stops."], [x for x in pieces if len(x) <= 80] or ["Home"]
    draw, rows, labels = random.Random(5), [], []
    for _ in range(PRACTICE_PAGES):
        tree = PageTree(_practice_page(draw, long, short))
        known = [i for i, k in enumerate(tree.keep) if k is not None]
        rows.append(block_features(tree)[0][known])
        labels += [float(tree.keep[i]) for i in known]
    return fit_trees(np.concatenate(rows), np.array(labels))


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; NULL and empty pages have an empty text."""

    def run(batches):
        for batch in batches:
            texts = list(main_texts((page.as_py() for page in batch.column(2)), model))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
