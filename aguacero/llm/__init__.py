"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames: document scoring (``toxicity``,
``quality``), near-duplicate grouping (``simhash``), benchmark decontamination
(``decontamination``), personal data (``pii``), source mixing (``mixing``), chat
formatting (``chat``), url rules (``url_rules``), vector search (``neighbours``),
token counts (``token_counts``), dataset manifests (``manifest``), filter audits
(``audit``) and packing into training windows (``packing``). ``queries`` applies
them to a folder of tables.
"""
