"""Finding and redacting personal data with built-in expressions: patterns propose spans and boosted trees choose."""
