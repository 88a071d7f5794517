"""End-to-end plans: the three reports, the whole workflow, trends and
table loads, each composed from the operators."""
