"""Preparation of text corpora for training language models.

One module per operator, each a set of DataFrame -> DataFrame functions:

  pieces        SentencePiece encoding and decoding by Viterbi search
  language      language identification by cross-parsing
  hamming       exact nearest neighbours of binary codes
  chat          chat logs folded into messages and rendered for training
  near_dup      near-duplicate documents by SetSketch registers
  shards        reproducible shuffle into shards
  secrets       credentials in texts, by who else holds them (SQL functions only)
  lines         near-duplicate lines by MinHash
  licenses      license notices by template markup
  leaks         benchmark passages in documents
  ranking       best documents for the words of a query
  packing       training sequences filled under several limits
  spelling      words one letter apart, led by the form in common use
  linking       connected components and star-shaped candidate links
  queries       each operator over the tables of a corpus folder
"""
