"""Preparation of text corpora for training language models.

Each module is one step: scoring documents (``toxicity``, ``quality``,
``languages``, ``perplexity``), finding copies and leaks (``near_copies``,
``decontamination``, ``repeats``), filtering pages by URL (``urls``), searching
vectors (``neighbours``, ``hard_negatives``), and producing files and training text
(``archives``, ``chats``, ``mixing``). ``words``, ``best`` and ``tables`` hold
what they share.
"""
