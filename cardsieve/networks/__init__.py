"""Link analysis of accounts connected by shared holder details or merchants."""
