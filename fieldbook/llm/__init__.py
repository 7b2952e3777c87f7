"""Jobs that prepare web text for training language models.

Each module holds one operator: archive reading, de-duplication by document,
line and passage, quality and source filters, decontamination, pseudonyms,
vector search and sequence packing.  Nothing else in the library imports this
package.
"""
