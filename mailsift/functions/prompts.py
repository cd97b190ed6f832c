"""Build few-shot prompts for a chat model and parse its replies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, struct, substring

from mailsift.functions.common import null_to_empty
from mailsift.functions.labels import LEGITIMATE, PHISHING
from mailsift.functions.text import lower_case, trim_whitespace

MAX_MESSAGE_LENGTH = 4000

INSTRUCTION = (
    "You screen incoming mail for a security team. "
    f"Classify each message with exactly one word: {PHISHING} or {LEGITIMATE}."
)

# Synthetic example messages, each paired with the expected answer.
FEW_SHOT_EXAMPLES = (
    (
        "Subject: Your parcel is on hold\n"
        "Body: Pay the 1.99 customs fee within two hours at http://parcel-fees.example "
        "or we will destroy the shipment.",
        PHISHING,
    ),
    (
        "Subject: Bike racks\n"
        "Body: The racks behind the east door are being repainted on Friday, "
        "so please use the ones in the garage.",
        LEGITIMATE,
    ),
)


def truncate_message(
    text: Column | str, max_length: int = MAX_MESSAGE_LENGTH
) -> Column:
    """Truncate a message to the maximum length allowed in one model request."""
    return substring(null_to_empty(text), 1, max_length)


def build_chat_turns(
    message: Column, examples: Sequence[tuple[str, str]] = FEW_SHOT_EXAMPLES
) -> Column:
    """Combine the system prompt, examples and message into an `array<struct<role, content>>`.

    Without examples the prompt is zero-shot.
    """
    turns = [("system", lit(INSTRUCTION))]
    for example, answer in examples:
        turns += [("user", lit(example)), ("assistant", lit(answer))]
    turns.append(("user", message))
    return array(
        *[
            struct(lit(role).alias("role"), content.alias("content"))
            for role, content in turns
        ]
    )


def reply_label(reply: Column | str) -> Column:
    """Return 1 if the reply contains 'phishing' or equals '1', otherwise 0. Null stays null.

    The rule is deliberately simple, so 'not phishing' also maps to 1.
    """
    normalized = lower_case(trim_whitespace(reply))
    return (normalized.contains(PHISHING) | (normalized == "1")).cast("int")
