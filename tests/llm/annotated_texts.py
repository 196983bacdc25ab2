"""Hand-annotated texts whose phrasing does not appear in the tagger's training data.

All people, keys and numbers are fictional. Entities are annotated as ``<type:text>``.
"""

from __future__ import annotations

import re

ANNOTATED_TEXTS = [
    "<name:John Smith> met <name:Maria Garcia> in New York on Monday. Later <name:Smith> flew home,"
    " while <name:Garcia> stayed until March.",
    "The prize went to Mr. <name:J. R. Tolkoven>, whose novel topped the list. <name:Tolkoven> did"
    " not attend, and critics say <name:tolkoven> rarely does.",
    "Dear Customer, your parcel has left our Leeds depot. If it is late, please contact Support or"
    " visit the Help Centre.",
    "According to <name:Priya Raghunathan>, an economist at Northfield University, prices will"
    ' fall. "We saw this in Spain," <name:Raghunathan> added.',
    "Minutes of the meeting. Present were <name:Klaus Obermeier>, <name:Sophie Delacroix-Petit> and"
    " <name:Tendai Mushonga>. <name:Obermeier> opened the session at noon.",
    "Our lawyer, Ms. <name:Adeyemi>, reviewed the Privacy Policy in June. In her note"
    " <name:ADEYEMI> objects to Section Four.",
    "The ferry leaves from George Harlan Bridge and passes Lake Vermont before it reaches Grand"
    " Central Station.",
    "hi, i talked to <name:Kevin Brandt> yesterday and <name:brandt> says the build is broken since"
    " commit 4f9a1c07be33d2e1.",
    "Ward round: Dr. <name:Lindqvist> saw the new admission. Relatives can call <phone:555 0173>"
    " after six. <name:Lindqvist> will decide on Friday.",
    'Set DB_PASSWORD = "<secret:q7Rw2LpZ90xTb4Hd>" in the file. Do not paste'
    " <secret:q7Rw2LpZ90xTb4Hd> into a ticket, and rotate it every Sunday.",
    "Gestern sprach Frau <name:Hollerbach> mit <name:Stefan Kowalczyk> über das Projekt. Danach"
    " schrieb <name:Hollerbach> einen Brief an die Stadt.",
    "Selon <name:Pierre Lemarchand>, la ville de Lyon paiera. <name:Lemarchand> reste prudent.",
    "Goals from <name:Diego Montalvo> and <name:Okonkwo> gave United the win. <name:Montalvo> has"
    " now scored in every Premier League match.",
    "Reach the night desk by telephone on <phone:020 7946 0018>. Our phone number for returns is"
    " <phone:555-0199>, and your order is 4471 2290.",
    "The Industrial Revolution began in Great Britain. Steam Power changed Europe and North"
    " America.",
    "This guide is maintained by <name:Emily R. Vance>. Send corrections to <name:Vance> or to the"
    " Documentation Team.",
]


def parse_annotated_texts() -> list[tuple[str, set[tuple[str, int, int]]]]:
    """Return each text with its markup stripped, along with its (type, start, end) entity spans."""
    examples = []
    for annotated_text in ANNOTATED_TEXTS:
        text, *parts = re.split(r"<(\w+):([^>]*)>", annotated_text)
        spans = set()
        for entity_type, entity, trailing_text in zip(
            parts[::3], parts[1::3], parts[2::3]
        ):
            spans.add((entity_type, len(text), len(text + entity)))
            text += entity + trailing_text
        examples.append((text, spans))
    return examples
