"""Line rules of the text cleaning, on made-up pages."""

import pytest

from tillcast.llm.line_quality import clean_lines

PROSE = "The river rose over night and nobody in the village had seen it that high before.\nBy noon the water stood at the mill, and people carried sacks of grain up the hill."
MENU = "Home\nAbout us\nOur products\nSpring sale\nStore finder\nGift cards\nContact"


@pytest.mark.parametrize("text, clean, kept", [
    (PROSE, PROSE, True),
    ("The flood\n" + PROSE, "The flood\n" + PROSE, True),  # a heading stays
    ("- flour\n- eggs\n- milk\n- salt\n- sugar\n1 spoon\n" + PROSE,) * 2 + (True,),  # so does a list
    ("Yes.\nNo!\nWhy?\nHere:\nThere.\n" + PROSE,) * 2 + (True,),  # and short sentences
    (MENU[:48] + "\n" + PROSE, PROSE, True),
    ("Home About Contact Login\n" + PROSE, PROSE, True),
    ("Home | News | Shop | Help\n" + PROSE, PROSE, True),
    ("Accept cookies to go on\n" + PROSE, PROSE, True),
    ("\n".join(f"Entry number {w}" for w in "abcdefghijklmn"), "", False),
    (MENU + "\n" + MENU + "\nThe river rose over night.", "The river rose over night.", False),
])
def test_rules(spark, text, clean, kept):
    row = clean_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.clean_text, row.kept) == (clean, kept)
