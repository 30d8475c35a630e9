"""Generic DataFrame operators, parameterised by column and independent of the holiday schema."""
