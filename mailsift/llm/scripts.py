"""Map characters to their Unicode script (writing system)."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

# Unicode blocks for each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "latin": [(0x41, 0x2FF), (0x1D00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "arabic": [
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "thaana": [(0x780, 0x7BF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "gurmukhi": [(0xA00, 0xA7F)],
    "gujarati": [(0xA80, 0xAFF)],
    "oriya": [(0xB00, 0xB7F)],
    "tamil": [(0xB80, 0xBFF)],
    "telugu": [(0xC00, 0xC7F)],
    "kannada": [(0xC80, 0xCFF)],
    "malayalam": [(0xD00, 0xD7F)],
    "sinhala": [(0xD80, 0xDFF)],
    "thai": [(0xE00, 0xE7F)],
    "lao": [(0xE80, 0xEFF)],
    "tibetan": [(0xF00, 0xFFF)],
    "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "ethiopic": [(0x1200, 0x139F)],
    "khmer": [(0x1780, 0x17FF)],
    "mongolian": [(0x1800, 0x18AF)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

NO_LETTER = 0
SCRIPT_NUMBERS = {
    name: number for number, name in enumerate(["other", *SCRIPT_RANGES], start=1)
}
N_SCRIPTS = len(SCRIPT_NUMBERS) + 1
_MARK = 255


class Alphabet:
    """Lookup tables from code point to script and to lowercase form (truncated to 16 bits)."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = code_points.view("U1")
        self._script = np.full(len(code_points), SCRIPT_NUMBERS["other"], np.uint8)
        for name, blocks in SCRIPT_RANGES.items():
            for first, last in blocks:
                self._script[first : last + 1] = SCRIPT_NUMBERS[name]
        self._script[~np.strings.isalpha(characters)] = NO_LETTER
        marks = [cp for cp in range(0x20000) if unicodedata.category(chr(cp))[0] == "M"]
        self._script[marks] = _MARK
        uppercase = np.flatnonzero(np.strings.isupper(characters))
        code_points[uppercase] = [ord(chr(cp).lower()[0]) for cp in uppercase]
        self.folded = code_points.astype(np.uint16)

    def scripts(self, code_points: np.ndarray) -> np.ndarray:
        """Return each character's script. Combining marks inherit their base character's script."""
        scripts = self._script.take(code_points)
        marks = np.flatnonzero(scripts == _MARK)
        bases = np.maximum.accumulate(
            np.where(np.diff(marks, prepend=-2) > 1, marks - 1, -1)
        )
        scripts[marks] = np.where(bases >= 0, scripts[bases], NO_LETTER)
        return scripts


@cache
def alphabet() -> Alphabet:
    return Alphabet()
