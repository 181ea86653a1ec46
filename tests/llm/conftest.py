"""Helpers for tests of the corpus operators."""

from __future__ import annotations

import re

import pytest


def fold(text: str) -> str:
    """Lower-case A to Z only."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="session")
def space_words():
    return lambda text: re.findall(r"[^\x20\x09-\x0D]+", fold(text or ""))


@pytest.fixture(scope="session")
def plain_words():
    return lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text or ""))
