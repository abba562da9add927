from oddhours.cli import main

main()
