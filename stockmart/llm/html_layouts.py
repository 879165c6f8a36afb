"""Generates training examples for the block classifier without manual labelling.

Pages with semantic markup provide weak labels. Their texts are also placed in random layouts, some
with no semantic markup at all, so that the classifier generalises beyond the sample's templates.
"""

import random
from collections.abc import Sequence

from stockmart.llm.html_blocks import Block, Element
from stockmart.llm.html_marks import BOILERPLATE_BITS, CONTENT_BIT, ROLES

Example = list[tuple[Block, bool]]

_BOILERPLATE_ROLES = [role for role in ROLES if role != "content"]
# Typical tag paths for body text. Common paths are repeated to increase their sampling weight.
_TEXT_PATHS = (
    "p p p p p p div h1 h2 h3 h4 ul/li ol/li blockquote blockquote/p pre section/p section/h2 "
    "table/tr/td table/tbody/tr/th dl/dt dl/dd figure/figcaption div/p"
).split()
_FILLER = " ".join(f"word{number}" for number in range(80))


def self_labelled(blocks: Sequence[Block]) -> Example:
    """Label blocks from their semantic markup. Return an empty list if none is main content."""
    role_mask = CONTENT_BIT | BOILERPLATE_BITS
    labelled = [
        (block, block.element.path & role_mask == CONTENT_BIT) for block in blocks
    ]
    return labelled if any(is_main for _, is_main in labelled) else []


def random_layout(texts: Sequence[str], rng: random.Random) -> Example:
    """Build a synthetic page from ``texts`` with boilerplate before, in and after its article."""
    return _LayoutBuilder(texts or [_FILLER], rng).page()


class _LayoutBuilder:
    def __init__(self, texts: Sequence[str], rng: random.Random):
        self._texts, self._chance = texts, rng

    def page(self) -> Example:
        rng = self._chance
        body = (
            Element().child("html").child("body") if rng.random() < 0.8 else Element()
        )
        body = self._wrapped(body)
        is_semantic = rng.random() < 0.7
        article = self._named(body, "content") if is_semantic else self._wrapped(body)

        main = []
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 13])):
            main.append(
                (
                    self._block(
                        article, rng.choice([0, 0, 0, 0.2, float(is_semantic)])
                    ),
                    True,
                )
            )
            if rng.random() < 0.15:
                main += self._boilerplate(article, beside_named=False)
        before, after = (
            [
                pair
                for _ in range(rng.randrange(4))
                for pair in self._boilerplate(body, is_semantic)
            ]
            for _ in range(2)
        )
        if not is_semantic and rng.random() < 0.1:
            return before + after or main
        return before + main + after

    def _boilerplate(self, parent: Element, beside_named: bool) -> Example:
        """Build a semantic section, a plain link list, or plain text outside a semantic article."""
        rng = self._chance
        count = rng.choice([1, 1, 2, 4])
        kind = rng.random()
        if kind < 0.15 and not parent.path & CONTENT_BIT:
            blocks = [self._block(self._wrapped(parent), 1.0)] * (count + 1)
        elif kind < 0.35 and beside_named:
            blocks = [self._block(self._wrapped(parent), 0.0) for _ in range(count)]
        else:
            section = self._named(parent, rng.choice(_BOILERPLATE_ROLES))
            blocks = [self._block(section, rng.choice([0, 0, 1])) for _ in range(count)]
        return [(block, False) for block in blocks]

    def _block(self, parent: Element, link_density: float) -> Block:
        rng = self._chance
        if rng.random() < 0.85:
            for tag in rng.choice(_TEXT_PATHS).split("/"):
                parent = parent.child(tag)
        max_words = rng.choice(
            [1, 2, 6] if link_density == 1 else [1, 3, 10, 30, None, None]
        )
        return Block(
            " ".join(rng.choice(self._texts).split()[:max_words]), parent, link_density
        )

    def _named(self, parent: Element, role: str) -> Element:
        selector = self._chance.choice(ROLES[role].split())
        element = (
            parent.child("div", f"class={selector[1:]}")
            if selector[0] == "."
            else parent.child(selector)
        )
        return self._wrapped(element)

    def _wrapped(self, element: Element) -> Element:
        while self._chance.random() < 0.3:
            element = element.child(
                "div", "class=" + "".join(self._chance.choices("qxzkw", k=4))
            )
        return element
