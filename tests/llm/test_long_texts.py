"""Scans take time in proportion to the text, also for texts full of what they look for. All secrets here are made up."""

import random
import time

import numpy as np
import pandas as pd
import pytest

from tickvane.llm import html_text, licences, secrets
from tickvane.llm.crf import LinearChain


def hash_list(size):
    rng = random.Random(1)
    line = [f"{rng.getrandbits(128):032x}  file{i}.bin token=abcdef{i}!x\n" for i in range(200)]
    return "".join(line[i % 200] for i in range(size // 62))


def notices(size):
    return "MIT License. SPDX-License-Identifier: (MIT OR Apache-2.0) " * (size // 58)


def unclosed(size):
    return "".join(f"<div class='box{i}'><b>word {i} </i>" for i in range(size // 36))


def scan_for_secrets(text):
    model = LinearChain(secrets.TAGS)
    model.features = {"digits=2": 1}
    model.emission, model.transition = np.array([[1.0, 0, 0], [0, 3.0, 0]]), np.zeros((3, 3))
    return secrets.find_secrets(text, "en", secrets.TokenTagger(model))


def learn_secrets(text):
    return secrets._training_rows(pd.Series([text]), pd.Series(["en"]))


@pytest.mark.parametrize("scan,made,size", [
    (licences.scan, notices, 2_500_000), (scan_for_secrets, hash_list, 2_500_000), (learn_secrets, hash_list, 600_000),
    (html_text.page_blocks, unclosed, 1_000_000)], ids=["licences", "secrets", "training", "pages"])
def test_twice_the_text_takes_about_twice_the_time(scan, made, size):
    def seconds(text):
        start = time.process_time()
        scan(text)
        return time.process_time() - start

    seconds(made(10_000))
    short, long = made(size), made(2 * size)
    assert min(seconds(long) for _ in range(2)) < 3 * min(seconds(short) for _ in range(2)) + 0.2
