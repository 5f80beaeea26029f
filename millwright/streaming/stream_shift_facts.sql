SELECT * FROM shift_facts
