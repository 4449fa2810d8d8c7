"""The eight standard trace analyses and their chart exports.

Six of them also have an ``_as_written`` variant that preserves a legacy definition, including its
quirks, so that new results can be compared with those published under that definition.
"""
