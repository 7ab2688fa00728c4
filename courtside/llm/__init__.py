"""Operations that prepare text for language-model training, each a Spark job over ``documents``.

Every operator takes a table with ``doc_id`` and ``text`` (URL verdicts: ``page_id`` and
``url``), reads only the columns it names, and returns a table of its own, so further
columns of the input may carry any name. Nothing outside this package imports it.
"""
