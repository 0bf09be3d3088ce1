"""Domain logic, implemented as DataFrame transformations.

Argument naming conventions: ``frames`` are raw JSON frames as stored in bronze,
``positions`` are decoded position reports and ``profiles`` are decoded ship profile messages.
All of them may contain duplicates and may be unordered.
"""
