"""Jobs that prepare text corpora for language-model training.

Each module holds one operation as functions from DataFrames to DataFrames;
``mercato.llm.queries`` applies them to a folder of tables.
"""
