"""A bidirectional LSTM in numpy that labels a sequence of page blocks as main text or not."""

from __future__ import annotations

import re
import zlib

import numpy as np

HIDDEN = 24
PATH_SIZE, WORD_SIZE = 256, 64
INPUT = PATH_SIZE + WORD_SIZE + 2

#: a block: the tags, classes and ids it lies in, its text, and how many of its characters are links
Block = tuple[list[str], str, int]


def features(blocks: list[Block]) -> np.ndarray:
    """Hashed counts of path parts and words, text length and share of links, one row per block."""
    x = np.zeros((len(blocks), INPUT), np.float32)
    for row, (path, text, linked) in zip(x, blocks, strict=True):
        for part in path:
            row[zlib.crc32(part.encode("utf-8", "replace")) % PATH_SIZE] = 1
        words = text.lower().split()
        places = np.array([zlib.crc32(word.encode("utf-8", "replace")) % WORD_SIZE for word in words], np.int64)
        row[PATH_SIZE:-2] = np.bincount(places, minlength=WORD_SIZE) / max(len(words), 1)
        row[-2:] = np.log1p(len(text)) / 8, linked / max(len(text), 1)
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Direction:
    """One LSTM layer over [time, sequence, feature]; padding at the end of a sequence never reaches its states."""

    def __init__(self, random: np.random.Generator):
        self.w = [random.normal(0, 0.1, (n, 4 * HIDDEN)).astype(np.float32) for n in (INPUT, HIDDEN)]
        self.w.append(np.repeat([0, 1, 0, 0], HIDDEN).astype(np.float32))

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        inputs = x @ self.w[0] + self.w[2]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, steps = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t, row in enumerate(inputs):
            gates = row + h @ self.w[1]
            i, f, o = (_sigmoid(g) for g in np.split(gates[:, : 3 * HIDDEN], 3, axis=1))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            steps.append((h, c, i, f, o, g))
            c = f * c + i * g
            h = states[t] = o * np.tanh(c)
        return states, steps

    def backward(self, x: np.ndarray, steps: list, upstream: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights for the gradient of every state."""
        gates = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
        recurrent = np.zeros_like(self.w[1])
        dh = dc = np.zeros_like(upstream[0])
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g = steps[t]
            squashed = np.tanh(f * c + i * g)
            dh = dh + upstream[t]
            dc = dc + dh * o * (1 - squashed**2)
            parts = [dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)]
            gates[t] = np.concatenate(parts, axis=1)
            recurrent += h.T @ gates[t]
            dh, dc = gates[t] @ self.w[1].T, dc * f
        flat = gates.reshape(-1, 4 * HIDDEN)
        return [x.reshape(-1, INPUT).T @ flat, recurrent, flat.sum(axis=0)]


class BlockLabeller:
    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        self.ways = [Direction(random), Direction(random)]
        self.out = random.normal(0, 0.1, (2, HIDDEN)).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    @staticmethod
    def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Padded inputs, the order that turns each sequence round within its length, and what is not padding."""
        lengths = np.array([len(page) for page in pages])
        time = np.arange(lengths.max())[:, None]
        x = np.zeros((lengths.max(), len(pages), INPUT), np.float32)
        for column, page in enumerate(pages):
            x[: len(page), column] = page
        return x, np.where(time < lengths, lengths - 1 - time, time), time < lengths

    def _logits(self, x: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, list]:
        columns = np.arange(x.shape[1])
        inputs = [x, x[turned, columns]]
        runs = [way.forward(part) for way, part in zip(self.ways, inputs, strict=True)]
        total = runs[0][0] @ self.out[0] + (runs[1][0] @ self.out[1])[turned, columns] + self.bias
        return total, [(part, *run) for part, run in zip(inputs, runs, strict=True)]

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        x, turned, _ = self._batch(pages)
        logits, _ = self._logits(x, turned)
        return [logits[: len(page), column] > 0 for column, page in enumerate(pages)]

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 6, batch: int = 16, rate: float = 0.01) -> None:
        """Adam on the logistic loss of every block."""
        weights = [*self.ways[0].w, *self.ways[1].w, self.out, self.bias]
        means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
        order, step = np.random.default_rng(2), 0
        for _ in range(epochs):
            picked = order.permutation(len(pages))
            for chosen in np.split(picked, range(batch, len(picked), batch)):
                x, turned, real = self._batch([pages[k] for k in chosen])
                logits, runs = self._logits(x, turned)
                truth = np.zeros_like(logits)
                for column, k in enumerate(chosen):
                    truth[: len(labels[k]), column] = labels[k]
                error = ((_sigmoid(logits) - truth) * real / real.sum()).astype(np.float32)
                errors = [error, error[turned, np.arange(len(chosen))]]
                gradients = []
                for way, (part, _, steps), e, out in zip(self.ways, runs, errors, self.out, strict=True):
                    gradients += way.backward(part, steps, e[..., None] * out)
                gradients.append(np.stack([np.einsum("tb,tbh->h", e, run[1]) for e, run in zip(errors, runs, strict=True)]))
                gradients.append(np.array([error.sum()], np.float32))
                step += 1
                for w, g, m, s in zip(weights, gradients, means, squares, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


#: where main text and everything else stand in common page layouts: tags, and classes or ids after a dot
MAIN_PLACES = """
article | article | article | main | main article | article section | .content | .post | .entry | .article | .story
.body | section .text | main .content | .page article | article .content | .article .body
"""
OTHER_PLACES = """
nav | header | footer | aside | form | .ad | .ads | .advert | .sidebar | .menu | .nav | .navigation | .header | .footer
.cookie | .notice | .consent | .comments | .comment | .banner | .promo | .sponsored | .related | .share | .social
.newsletter | .subscribe | .login | .search | .breadcrumb | .popup | .widget | .copyright | .legal | head title | button
section .comments | ol .comment | header nav | aside .related | label | select
.responses | .disqus | .disqus .thread | .replies | .discussion | .gdpr | .privacy | .topbar | .masthead | .toolbar | .bottom
.alert | .modal | .overlay | .recommended | .trending | .tags | .author .bio | .pagination | .survey | .donate
"""
#: names that tell nothing about what they hold, and the share of places that carry only such names or made-up ones
NEUTRAL = ".row .col .md .container .wrapper .inner .block .box .left .right .grid .cell .panel .module .clearfix .region".split()
NEUTRAL_SHARE = 0.2


def _places(text: str) -> list[list[str]]:
    return [place.split() for place in re.split(r"[|\n]", text.strip())]


def unnamed(random: np.random.Generator) -> list[str]:
    """A place whose names do not tell what it holds."""
    made_up = "." + "".join(chr(97 + k) for k in random.integers(0, 26, 7))
    return [str(name) for name in random.choice([*NEUTRAL, made_up, made_up], random.integers(1, 4))]


def layouts(words: list[str], n_pages: int = 1000, seed: int = 3) -> tuple[list[list[Block]], list[np.ndarray]]:
    """Example pages with labels: main text among other parts, which may also stand inside the main text."""
    random = np.random.default_rng(seed)
    main_places, other_places = _places(MAIN_PLACES), _places(OTHER_PLACES)
    pages, labels = [], []
    for _ in range(n_pages):
        blocks, truth = [], []

        def add(place: list[str], tags: list[str], size: int, linked: float, is_main: bool, blocks=blocks, truth=truth) -> None:
            for _ in range(random.integers(1, 7)):
                text = " ".join(words[k] for k in random.integers(0, len(words), random.integers(1, size)))
                parts = [p if not p.startswith(".") else ("div", p) for p in place]
                path = ["html", "body", *(q for p in parts for q in ([p] if isinstance(p, str) else p))]
                if is_main or random.random() < 0.7:
                    path.append(random.choice(tags))
                blocks.append((path, text, int(linked * len(text))))
                truth.append(is_main)

        def others(inside: list[str], most: int, add=add) -> None:
            for _ in range(random.integers(0, most)):
                if random.random() < NEUTRAL_SHARE:
                    # only short texts and links give these away
                    add([*inside, *unnamed(random)], ["li", "a", "div"], 6, 1, False)
                    continue
                place = other_places[random.integers(len(other_places))]
                add([*inside, *place], ["li", "p", "div", "a"], random.choice([6, 40]), random.choice([0, 0, 1]), False)

        others([], 5)
        around = [[], ["div"], [".wrapper"], [".container"]][random.integers(4)]
        is_named = random.random() >= NEUTRAL_SHARE
        place = [*around, *(main_places[random.integers(len(main_places))] if is_named else unnamed(random))]
        for _ in range(random.integers(1, 4)):
            add(place, ["p", "p", "p", "h1", "h2", "li", "blockquote", "td", "div"], random.choice([4, 30, 120]), 0, True)
            if random.random() < 0.3:
                others(place, 3)
        others([], 5)
        pages.append(blocks)
        labels.append(np.array(truth))
    return pages, labels
