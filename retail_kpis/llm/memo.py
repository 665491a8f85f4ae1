"""Work on distinct words instead of on every word: natural text repeats most of them."""

from collections.abc import Callable, Iterator, Sequence


class Memo(dict):
    """What ``compute`` gives for each word met, computed for many new words at a time.

    When more than ``most`` words would be held, it forgets the old ones first, so
    memory stays bounded by ``most`` and the words of one slice.
    """

    def __init__(self, compute: Callable[[list], Sequence], most: int = 300_000):
        super().__init__()
        self.compute, self.most = compute, most

    def learn(self, texts: list[list]) -> None:
        """Make the words of all these texts known."""
        words = set().union(*texts)
        new = [w for w in words if w not in self]
        if len(self) + len(new) > self.most:
            self.clear()
            new = list(words)
        if new:
            self.update(zip(new, self.compute(new)))


def slices(texts: Sequence, characters: int = 1 << 20) -> Iterator[range]:
    """Ranges of rows whose texts together hold about so many characters; a longer text has a range of its own."""
    start = held = 0
    for i, text in enumerate(texts):
        size = len(text) if text else 0
        if held and held + size > characters:
            yield range(start, i)
            start, held = i, 0
        held += size
    if start < len(texts):
        yield range(start, len(texts))
