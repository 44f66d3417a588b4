"""Validation checks for submitted workbooks, and the error reports that explain rejections."""
