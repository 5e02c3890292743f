SELECT * FROM fanout
