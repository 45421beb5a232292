from tradecredit.cli import main

main()
