"""HTML extraction: a recurrent network that labels every block of a page as article or not.

Pages are read as sequences of text blocks.  A block is described by its tag path and by a
hashed vector of its words.  A bidirectional LSTM reads the sequence both ways, so each
decision knows the whole page: a short line between paragraphs is article, the same line
among links is not.

No labelled pages are needed.  For training, texts of a bounded sample of pages are set into
layouts with the usual markup of articles, menus, sidebars, forms, comments and so on, whose
roles are then known.  Texts are drawn alike for all roles, so the network learns to go by
structure and not by topic or language.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.llm.batches import map_batches
from starprep.llm.page_blocks import blocks

N_PATH, N_WORDS, N_PLAIN = 256, 32, 4
N_INPUTS = N_PATH + N_WORDS + N_PLAIN

#: Markup around article text.  ``{}`` takes the blocks.
ARTICLE = ["<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="content">{}</div>',
           '<div id="content"><div class="post">{}</div></div>', '<section class="article-body">{}</section>', '<div class="entry-content">{}</div>',
           '<div id="main"><div class="story">{}</div></div>', '<div class="container"><article class="post">{}</article></div>', '<div class="text">{}</div>', "<div>{}</div>"]
#: Markup around everything else, by role.
OTHER = {
    "menu": ["<nav><ul>{li}</ul></nav>", '<div class="menu"><ul>{li}</ul></div>', '<ul id="navigation">{li}</ul>', '<div class="breadcrumb">{a}</div>', '<nav class="navbar">{a}</nav>', '<div class="pagination">{a}</div>', '<div class="share social links">{a}</div>'],
    "header": ["<header>{p}</header>", '<div id="header">{p}</div>', '<header class="site-header"><h1>{t}</h1>{p}</header>', '<div class="masthead banner">{p}</div>'],
    "footer": ["<footer>{t}</footer>", "<footer>{p}</footer>", '<div id="footer">{p}</div>', '<div class="footer copyright">{t}</div>'],
    "sidebar": ["<aside>{p}</aside>", '<div class="sidebar">{p}</div>', '<div id="sidebar"><h3>{t}</h3><ul>{li}</ul></div>', '<aside class="related"><ul>{li}</ul></aside>', '<div class="widget">{p}</div>'],
    "notice": ['<div class="notice">{t}</div>', '<div class="cookie-banner"><p>{t}</p></div>', '<div id="cookie-consent" role="dialog">{p}</div>', '<div class="alert" role="alert">{t}</div>', '<div class="newsletter popup">{p}</div>'],
    "advert": ['<div class="ad">{t}</div>', '<div class="ads">{p}</div>', '<div class="advert">{t}</div>', '<div class="advertisement sponsored"><p>{t}</p></div>', '<div id="promo">{p}</div>', '<ins class="adsbygoogle">{t}</ins>'],
    "form": ["<form><label>{t}</label><button>{t}</button></form>", '<form class="search">{p}</form>', '<div class="login"><form><p>{t}</p></form></div>'],
    "comments": ['<div class="comments">{p}</div>', '<section id="comments"><h3>{t}</h3><div class="comment"><p>{t}</p></div><div class="comment"><p>{t}</p></div></section>', '<ol class="comment-list">{li}</ol>', '<div id="disqus_thread" class="reader-comments">{p}</div>', '<article class="comment"><p>{t}</p></article>'],
}
_MARK = "\ue000"  # a private-use character that marks article blocks while a layout is read


def compose(texts: list[str], rng: random.Random) -> list[tuple[tuple[str, ...], str, int]]:
    """A page in a random layout, as (path, text, whether it is article)."""
    escape = lambda s: s.replace("&", "&amp;").replace("<", "&lt;").replace(_MARK, "")
    whole = lambda: escape(rng.choice(texts))
    short = lambda: " ".join(whole().split()[:rng.choice((1, 1, 2, 4, 8, 16))])

    def other(role: str) -> str:
        piece = rng.choice(OTHER[role])
        while "{t}" in piece:
            piece = piece.replace("{t}", rng.choice((short, whole))(), 1)
        return piece.format(li="".join(f'<li><a href="/x">{short()}</a></li>' for _ in range(rng.randint(2, 9))),
                            a=" ".join(f'<a href="/x">{short()}</a>' for _ in range(rng.randint(2, 6))),
                            p="".join(f"<p>{rng.choice((short, whole))()}</p>" for _ in range(rng.randint(1, 4)))) if _has_lists(piece) else piece

    def article() -> str:
        body = [f"<h1>{_MARK}{short()}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.choice((1, 2, 3, 5, 8, 14))):
            kind = rng.random()
            text = rng.choice((whole, whole, whole, short))()
            body.append(f"<h2>{_MARK}{text}</h2>" if kind < 0.08 else f"<ul><li>{_MARK}{text}</li><li>{_MARK}{short()}</li></ul>" if kind < 0.14
                        else f"<blockquote>{_MARK}{text}</blockquote>" if kind < 0.18 else f"<table><tr><td>{_MARK}{text}</td></tr></table>" if kind < 0.2
                        else f"<p><b>{_MARK}{text}<br>" if kind < 0.3 else f"<p>{_MARK}{text}</p>")
            if rng.random() < 0.06:
                body.append(other(rng.choice(("advert", "notice", "sidebar", "menu", "form"))))
        return rng.choice(ARTICLE).replace("{}", "".join(body))

    before = [other(r) for r in ("notice", "header", "menu", "advert", "form", "sidebar") if rng.random() < 0.45]
    after = [other(r) for r in ("menu", "advert", "sidebar", "comments", "form", "notice", "footer") if rng.random() < 0.45]
    page = f"<html><head><title>{short()}</title></head><body>{''.join(before)}{article()}{''.join(after)}</body></html>"
    return [(path, text.replace(_MARK, ""), int(_MARK in text)) for path, text in blocks(page) if text != _MARK]


def _has_lists(piece: str) -> bool:
    """Whether a layout still has places for lists."""
    return any(field in piece for field in ("{li}", "{a}", "{p}"))


_paths: dict[tuple[str, ...], np.ndarray] = {}


def describe(page: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """Input vectors of a page's blocks: hashed tag path, hashed words, and length and place."""
    out = np.zeros((len(page), N_INPUTS), np.float32)
    for i, (path, text) in enumerate(page):
        known = _paths.get(path)
        if known is None:
            if len(_paths) > 100_000:
                _paths.clear()
            known = _paths[path] = np.unique([zlib.crc32(p.encode("utf-8", "surrogatepass")) % N_PATH for p in path]).astype(np.int64)
        out[i, known] = 1
        words = [zlib.crc32(w) % N_WORDS for w in text.lower().encode("utf-8", "surrogatepass").split()]
        out[i, N_PATH:N_PATH + N_WORDS] = np.bincount(words, minlength=N_WORDS) / len(words)
        out[i, -N_PLAIN:] = min(len(words), 100) / 100, min(len(words), 10) / 10, "a" in path, 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one yes-or-no output per block."""

    def __init__(self, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        draw = lambda *shape: rng.normal(0, 0.15, shape).astype(np.float32)
        self.weights = {f"{k}{d}": w for d in "fb" for k, w in (("W", draw(N_INPUTS, 4 * hidden)), ("U", draw(hidden, 4 * hidden)))}
        self.weights |= {"V": draw(2 * hidden), "b": np.zeros(1, np.float32)}

    @staticmethod
    def _stack(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages as one (step, page, input) array, the reading order backwards, and which steps are real."""
        sizes = np.array([len(p) for p in pages])
        x = np.zeros((sizes.max(), len(pages), N_INPUTS), np.float32)
        for i, page in enumerate(pages):
            x[:len(page), i] = page
        step = np.arange(len(x))[:, None]
        return x, np.where(step < sizes, sizes - 1 - step, step), step < sizes

    def _read(self, x: np.ndarray, direction: str) -> tuple[np.ndarray, list]:
        """States after every step, and what the way back needs."""
        n, u = self.hidden, self.weights["U" + direction]
        given = x @ self.weights["W" + direction]
        h = c = np.zeros((x.shape[1], n), np.float32)
        states, trace = np.empty((*x.shape[:2], n), np.float32), []
        for t in range(len(x)):
            z = given[t] + h @ u
            gates, new = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            before, last = c, h
            c = gates[:, n:2 * n] * c + gates[:, :n] * new
            bent = np.tanh(c)
            h = states[t] = gates[:, 2 * n:] * bent
            trace.append((gates, new, before, bent, last))
        return states, trace

    def scores(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each block how likely it is article."""
        x, back, _ = self._stack(pages)
        column = np.arange(len(pages))
        forward, _ = self._read(x, "f")
        backward, _ = self._read(x[back, column], "b")
        out = _sigmoid(np.concatenate([forward, backward[back, column]], 2) @ self.weights["V"] + self.weights["b"])
        return [out[:len(page), i] for i, page in enumerate(pages)]

    def _gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        x, back, real = self._stack(pages)
        column, n = np.arange(len(pages)), self.hidden
        inputs = {"f": x, "b": x[back, column]}
        runs = {d: self._read(inputs[d], d) for d in "fb"}
        joined = np.concatenate([runs["f"][0], runs["b"][0][back, column]], 2)
        wanted = np.zeros(real.shape, np.float32)
        for i, y in enumerate(labels):
            wanted[:len(y), i] = y
        error = np.where(real, _sigmoid(joined @ self.weights["V"] + self.weights["b"]) - wanted, 0) / real.sum()
        grad = {"V": np.einsum("tb,tbh->h", error, joined), "b": error.sum(keepdims=True)[0]}
        spread = error[..., None] * self.weights["V"]
        for d, own in (("f", spread[..., :n]), ("b", spread[..., n:][back, column])):
            u, (_, trace) = self.weights["U" + d], runs[d]
            dz = np.empty((*real.shape, 4 * n), np.float32)
            dh = dc = np.zeros((len(pages), n), np.float32)
            du = np.zeros_like(u)
            for t in range(len(x) - 1, -1, -1):
                gates, new, before, bent, last = trace[t]
                i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
                dh = dh + own[t]
                dc = dc + dh * o * (1 - bent ** 2)
                dz[t] = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new ** 2)], 1)
                du += last.T @ dz[t]
                dh, dc = dz[t] @ u.T, dc * f
            grad["U" + d] = du
            grad["W" + d] = inputs[d].reshape(-1, N_INPUTS).T @ dz.reshape(-1, 4 * n)
        return grad

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], passes: int, batch: int = 32, rate: float = 0.01) -> "BlockLabeller":
        """Adam over batches of pages of similar length."""
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        order, rng, step = np.argsort([len(p) for p in pages], kind="stable"), np.random.default_rng(11), 0
        groups = [order[i:i + batch] for i in range(0, len(order), batch)]
        for _ in range(passes):
            for g in rng.permutation(len(groups)):
                step += 1
                for k, d in self._gradients([pages[i] for i in groups[g]], [labels[i] for i in groups[g]]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * d
                    square[k] = 0.999 * square[k] + 0.001 * d * d
                    self.weights[k] = (self.weights[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        return self


def train_labeller(texts: list[str], n_layouts: int = 600, passes: int = 12, seed: int = 3) -> BlockLabeller:
    """Fit the network on ``n_layouts`` random layouts filled with ``texts``."""
    rng = random.Random(seed)
    made = [page for page in (compose(texts or ["text"], rng) for _ in range(n_layouts)) if page]
    return BlockLabeller().fit([describe([b[:2] for b in page]) for page in made], [np.array([b[2] for b in page], np.float32) for page in made], passes)


def sample_texts(pages: DataFrame, html_col: str, n_pages: int) -> list[str]:
    """Block texts of ``n_pages`` different pages of up to 100,000 characters, the same ones for the same table.

    The pages with the smallest hashes are taken.  The hashes are found first, so that only these pages travel.
    """
    hashed = (pages.select(F.col(html_col).cast("string").alias("html")).where("length(html) BETWEEN 1 AND 100000")
              .withColumn("hash", F.xxhash64("html")))
    chosen = [row.hash for row in hashed.select("hash").distinct().orderBy("hash").limit(n_pages).collect()]
    rows = hashed.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("html").alias("html")).collect()
    return [text for row in sorted(rows, key=lambda row: row.hash) for _, text in blocks(row.html)]


def extract_main_text(
    pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    model: BlockLabeller | None = None, n_training_pages: int = 200,
) -> DataFrame:
    """One row per page: ``page_id, url, text``, where ``text`` joins the article blocks by blank lines.

    Without a ``model``, one is trained on layouts filled from ``n_training_pages`` pages; this sample
    bounds the training alone, and every page is labelled whole.

    NULL, empty and text-free pages give an empty text.  Repeated rows give repeated results, an
    empty table an empty one, and other columns of ``pages`` are ignored.
    """
    model = model or train_labeller(sample_texts(pages, html_col, n_training_pages))

    def label(batch):
        found = [blocks(page) for page in batch["html"]]
        texts = [""] * len(found)
        order = sorted((i for i, page in enumerate(found) if page), key=lambda i: len(found[i]))
        for at in range(0, len(order), 128):
            group = order[at:at + 128]
            for i, score in zip(group, model.scores([describe(found[i]) for i in group])):
                texts[i] = "\n\n".join(text for (_, text), s in zip(found[i], score) if s >= 0.5)
        return list(zip(batch["page_id"], batch["url"], texts))

    chosen = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return map_batches(chosen, label, f"page_id {dict(chosen.dtypes)['page_id']}, url string, text string")


def run_extract_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
