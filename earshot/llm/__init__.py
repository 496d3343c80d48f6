"""Preparing text for language-model training: formatting, archives, packing,
repeat removal, near duplicates, decontamination, language and URL filters, search."""
