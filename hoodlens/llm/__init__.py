"""Operations that turn a corpus of documents into training data.

Each module holds one operator, a function from DataFrames to a DataFrame:

- ``mixing``: sample sources to target weights
- ``toxicity``: score documents with a weighted clause grammar
- ``licences``: find licence notices with a trained paragraph classifier
- ``near_duplicates``: link near-identical documents
- ``embedding_links``: link vectors within a cosine radius
- ``revisits``: fill in not-modified web captures from earlier full ones
- ``packing``: pack token pieces into fixed-length sequences
- ``token_files``: token ids in keyed binary shards
- ``quality``: robust outliers among text statistics
- ``tool_calls``: link, order and check the tool calls of conversations
- ``fill_in_middle``: cut texts in three and move the middle to the end
- ``merkle``: hash trees over a corpus, with a proof for every document
- ``repeats``: find long passages that repeat anywhere in the corpus

``jobs`` applies them to a folder of tables.
"""
