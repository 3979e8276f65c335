"""Which characters count as text, and which as letters, when telling languages apart."""

from __future__ import annotations

import numpy as np

from tenantlens.llm.language_id import MARK, letters


def test_letters_of_every_script_and_their_marks_count():
    hindi, thai, rare = "हिन्दी", "ที่นี่", chr(0x31350) + chr(0x20000)
    codes, owner = letters([hindi, thai, rare, "\u0301 12 !", "Ab1"])
    text = codes != 32
    assert np.bincount(owner[text], minlength=5).tolist() == [len(hindi), len(thai), 2, 1, 2]
    assert np.bincount(owner[text & (codes < MARK)], minlength=5).tolist() == [3, 2, 2, 0, 2]
