"""Training-data operators: language-model scoring, filters, de-duplication, tokenising and packing.

Each module holds one operator with its own interface; :mod:`eventkeep.llm.queries` applies
them to the ``documents``, ``labels`` and ``embeddings`` tables of a data folder. Python code
that runs on executors is pickled by reference, so ship the package with the job.
"""
