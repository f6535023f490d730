"""Content-selected anchors: equal runs of words get equal anchors, wherever they stand."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from mercato.llm.words import Words, ranges, span_hashes

GRAM = 8


@dataclass
class Stretches:
    """Stretches of consecutive windows with the same anchor, over all texts of a ``Words``.

    ``anchor`` is the least hash among the GRAM-word runs inside each of the windows, ``first`` and
    ``last`` are the first words of the first and last window, ``text`` is the text they lie in,
    ``anchors`` counts the places of the anchor, and ``anchor_at`` lists them, stretch after stretch.
    """

    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray
    text: np.ndarray
    anchors: np.ndarray
    anchor_at: np.ndarray


def stretches(words: Words, window: int) -> Stretches:
    """All windows of ``window`` words, grouped by anchor.  A window's anchor depends on its own words only."""
    at, _ = words.runs(window)
    if not len(at):
        none = np.zeros(0, np.int64)
        return Stretches(none.astype(np.uint64), none, none, none, none, none)
    gram = min(GRAM, window)
    start = np.arange(len(words.hash) - gram + 1)
    grams = least = span_hashes(words, start, start + gram)
    span, size = window - gram + 1, 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    anchor = np.minimum(least[at], least[at + span - size])
    new = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1] + 1) | (anchor[1:] != anchor[:-1]))))
    first, last = at[new], at[np.append(new[1:], len(at)) - 1]
    anchor, reach = anchor[new], last - first + span
    places = ranges(first, reach)
    match = np.flatnonzero(grams[places] == np.repeat(anchor, reach))
    anchors = np.diff(np.searchsorted(match, np.cumsum(reach)), prepend=0)
    return Stretches(anchor, first, last, np.searchsorted(words.first, first, "right") - 1, anchors, places[match])
