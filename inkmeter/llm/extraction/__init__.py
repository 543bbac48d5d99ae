"""Extract the main text of web pages with a conditional random field over the DOM tree.

``dom`` parses a page into block elements and text runs, ``features`` computes node features, ``tree_model``
runs message passing over the tree, and ``main_text`` trains and applies the model on Spark.
"""
