"""Text corpus preparation for language model training.

Nothing else in the library depends on this subpackage. All of its operators treat null text as an
empty string, and an added column replaces an input column of the same name.
"""
