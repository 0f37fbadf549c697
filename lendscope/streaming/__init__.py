"""Structured Streaming jobs over loan rows as they arrive.

Every job keeps all it needs under one root folder: Spark's checkpoint, with the
running state, and the results. Running totals are written as whole values, each
micro-batch to its own folder, so a micro-batch that runs again after a stop only
repeats what it wrote before; the ``*_result`` functions read the latest value of
every key. Arriving rows themselves are merged into a register whose ledger enters each
micro-batch once.
"""
